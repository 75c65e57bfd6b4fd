"""Lists renewed by live ratings, against solving each user's problem directly."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from feedlens.sources.tables import stream_folder
from feedlens.streaming import live_lists

RANK, REG = 3, 0.01
RATING = StructType().add("userId", "integer").add("movieId", "integer").add("rating", "float")


def solved(ratings, factors):
    """User vector by stacked least squares: ratings, then the penalty as rows of their own."""
    known = [(factors[m], r) for m, r in ratings if m in factors]
    rows = np.array([v for v, _ in known] + [np.sqrt(REG * len(known)) * e for e in np.eye(RANK)])
    return np.linalg.lstsq(rows, np.array([r for _, r in known] + [0] * RANK), rcond=None)[0], len(known)


@pytest.mark.parametrize("per_block", [100_000, 7])
def test_live_ratings_renew_only_their_users_lists(spark, scratch, monkeypatch, per_block):
    monkeypatch.setattr(live_lists, "MOVIES", per_block)
    rng = random.Random(1)
    factors = {m: [rng.uniform(-1, 1) for _ in range(RANK)] for m in range(25)}
    table = spark.createDataFrame(list(factors.items()), "id int, features array<float>")
    draw = lambda users, n: [(rng.choice(users), rng.randrange(28), rng.choice([0.5, 3.0, 5.0])) for _ in range(n)]
    train, batches = draw(range(10), 60), [draw([1, 2, 50], 20), draw([2, 3], 9), [(60, 27, 5.0)]]
    seen = {}
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, RATING).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # each round stops the stream and goes on from its checkpoint
        live_lists.keep_lists(stream_folder(spark, f"{scratch}/in", RATING), spark.createDataFrame(train, RATING), table,
                              f"{scratch}/out", f"{scratch}/ck", REG, 10)
        before, seen = seen, {}
        for r in live_lists.current_lists(spark, f"{scratch}/out").collect():
            seen.setdefault(r.userId, []).append(tuple(r)[1:])
        all_rows = train + [r for b in batches[:n + 1] for r in b]
        assert set(seen) == {u for b in batches[:n + 1] for u, m, _ in b if m in factors}
        for user, rows in seen.items():
            vector, count = solved([(m, r) for u, m, r in all_rows if u == user], factors)
            scores = {m: float(np.dot(vector, np.float32(v))) for m, v in factors.items()}
            rows.sort()
            assert [r[0] for r in rows] == list(range(1, 11)) and {r[3] for r in rows} == {count}
            assert [r[2] for r in rows] == pytest.approx(sorted(scores.values(), reverse=True)[:10], abs=1e-4)
            assert [r[2] for r in rows] == pytest.approx([scores[r[1]] for r in rows], abs=1e-4)
            if user not in {u for u, m, _ in batch if m in factors}:
                assert rows == before[user]


def test_memory_of_a_task_does_not_grow_with_the_movies():
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(50_000, 1))
    users = pa.RecordBatch.from_arrays([pa.array(range(300), pa.int32()), pa.array([1] * 300), pa.array([[1.0, 2.0]] * 300)],
                                       ["userId", "n", "sums"])
    tracemalloc.start()
    try:
        lists = list(live_lists._top(np.arange(len(factors)), factors, REG, 2)(iter([users])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    best = np.argsort(-factors[:, 0])[:2].tolist()
    assert [m for batch in lists for m in batch.column("movieId").to_pylist()] == best * 300
    assert peak < 64 << 20
