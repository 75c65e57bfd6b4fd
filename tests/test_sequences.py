"""Ordered steps against trying every start, with time cut in several ways."""

import datetime as dt
import random

import pytest

from feedlens.operators import sequences

T0 = dt.datetime(2024, 1, 1)


def try_every_start(rows, steps, limit):
    best = {}
    for key in {k for k, _, v in rows if v == steps[0]}:
        own = sorted({(t, v) for k, t, v in rows if k == key and t is not None})
        for start, value in own:
            if value != steps[0]:
                continue
            now, k = start, 1
            while True:
                if k not in best.setdefault(key, {}) or now < best[key][k]:
                    best[key][k] = now
                later = [t for t, v in own if k < len(steps) and v == steps[k] and now < t <= start + limit]
                if not later:
                    break
                now, k = min(later), k + 1
    return {(key, max(found), T0 + dt.timedelta(seconds=found[max(found)])) for key, found in best.items() if found}


@pytest.mark.parametrize("steps", [["a", "b", "c", "d"], ["a", "b", "a"], ["a", "a"], ["b"]])
@pytest.mark.parametrize("width,per_block", [(1, 5), (4, 3), (60, 1440)])
def test_any_slicing_finds_the_same_runs(spark, monkeypatch, steps, width, per_block):
    monkeypatch.setattr(sequences, "SLICES", per_block)
    rng = random.Random(len(steps))
    rows = [(key, rng.randrange(150), rng.choice("abcdx")) for key in range(40) for _ in range(rng.choice([1, 5, 12, 40]))]
    rows += rows[:50]
    table = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t), v, "x") for k, t, v in rows] + [(1, None, "a", "x")],
                                  "client int, t timestamp, page string, key string")
    for limit in (20, 90):
        got = {tuple(r) for r in sequences.ordered_steps(table, "client", "t", "page", steps, limit, width).collect()}
        assert got == try_every_start(rows, steps, limit)
