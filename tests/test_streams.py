"""Streaming jobs over file streams built by the tests: several batches, restarts,
replayed batches, windows and user state."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import decode
from feedlens.plans.streams import running_event_counts_job, two_feed_totals_job
from feedlens.sources.replay import stage_in_slices
from feedlens.sources.sinks import latest_per_key, latest_snapshot
from feedlens.sources.tables import read_table, stream_folder
from feedlens.streaming import counts
from feedlens.streaming.current import current_ratings, keep_current
from feedlens.streaming.joins import interval_left_join
from feedlens.streaming.runner import AVAILABLE_NOW
from feedlens.streaming.state import keyed_state

T0 = dt.datetime(2024, 1, 1)


def event_rows(events, start=0):
    return [(1, T0 + dt.timedelta(seconds=start + i),
             (T0 + dt.timedelta(seconds=start + i)).strftime("%Y-%m-%d %H:%M:%S") + ";" + e)
            for i, e in enumerate(events)]


def append_file(spark, folder, rows, schema=schemas.EVENT_LINES):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_replay_in_slices_equals_batch_counts(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "event_lines")
    slices = stage_in_slices(lines, "arrived_at", 7 * 24 * 3600, f"{scratch}/feed")
    assert len(slices) >= 3
    source = stream_folder(spark, f"{scratch}/feed", schemas.EVENT_LINES, 1)
    running_event_counts_job(source, AVAILABLE_NOW, f"{scratch}/cp", f"{scratch}/out")
    batches = glob.glob(f"{scratch}/out/batch_id=*")
    assert len(batches) >= len(slices)
    got = {r.event: r.n for r in latest_snapshot(spark, f"{scratch}/out").collect()}
    want = {r.event: r.n for r in decode.decode_events(lines)[0].groupBy("event").count()
            .withColumnRenamed("count", "n").collect()}
    assert got == want


def test_two_feeds_across_a_restart(spark, scratch):
    f1, f2 = f"{scratch}/f1", f"{scratch}/f2"

    def run():
        two_feed_totals_job(stream_folder(spark, f1, schemas.EVENT_LINES),
                            stream_folder(spark, f2, schemas.EVENT_LINES),
                            AVAILABLE_NOW, f"{scratch}/cp", f"{scratch}/out")
        return sorted(tuple(r) for r in latest_snapshot(spark, f"{scratch}/out").collect())

    append_file(spark, f1, event_rows(["a", "a", "b"]))
    append_file(spark, f2, event_rows(["a", "c"]))
    assert run() == [("a", 2, 1, 3), ("b", 1, None, 1)]
    append_file(spark, f1, event_rows(["c"], 10))
    append_file(spark, f2, event_rows(["c"], 10))
    assert run() == [("a", 2, 1, 3), ("b", 1, None, 1), ("c", 1, 2, 3)]


def test_replayed_batch_counts_once(spark, scratch):
    feed = f"{scratch}/feed"
    append_file(spark, feed, event_rows(["x", "y", "x"]))
    append_file(spark, feed, event_rows(["x"], 10))

    def run():
        running_event_counts_job(stream_folder(spark, feed, schemas.EVENT_LINES, 1),
                                 AVAILABLE_NOW, f"{scratch}/cp", f"{scratch}/out")
        return {r.event: r.n for r in latest_snapshot(spark, f"{scratch}/out").collect()}

    assert run() == {"x": 3, "y": 1}
    # Simulate a crash after the last batch wrote its output but before it was
    # committed: the batch is run again and must replace, not add to, its output.
    commits = sorted(glob.glob(f"{scratch}/cp/commits/[0-9]*"), key=lambda p: int(
        os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert run() == {"x": 3, "y": 1}


def test_sliding_window_memberships(spark, scratch):
    rows = [(T0 + dt.timedelta(seconds=s), f"1:2:{s}") for s in (1, 3, 5)]
    append_file(spark, f"{scratch}/in", rows, schemas.RATING_LINES)
    rated = decode.decode_rating_lines(stream_folder(spark, f"{scratch}/in",
                                                     schemas.RATING_LINES))[0]
    counts.window_parts_each_batch(rated, "rated_at", [], f"{scratch}/out", f"{scratch}/cp", "4 seconds", "2 seconds")
    got = sorted((r.window_start.second if r.window_start >= T0 else -2, r.n)
                 for r in counts.window_totals(spark, f"{scratch}/out", []).collect())
    assert got == [(-2, 1), (0, 2), (2, 2), (4, 1)]


def test_user_state_visits_only_keys_with_new_rows(spark, scratch):
    feed = f"{scratch}/feed"
    append_file(spark, feed, event_rows(["a", "a", "b"]))
    append_file(spark, feed, event_rows(["a"], 10))

    def visits(new_rows, stored):
        return (stored or 0) + 1

    events = decode.decode_events(stream_folder(spark, feed, schemas.EVENT_LINES, 1))[0]
    counts.updates_each_batch(keyed_state(events, "event", visits), f"{scratch}/out",
                              f"{scratch}/cp")
    got = {r.key: r.n for r in latest_per_key(spark, f"{scratch}/out", ["key"]).collect()}
    assert got == {"a": 2, "b": 1}
    events2 = decode.decode_events(stream_folder(spark, feed, schemas.EVENT_LINES, 1))[0]
    counts.updates_each_batch(keyed_state(events2, "event"), f"{scratch}/out2",
                              f"{scratch}/cp2")
    got = {r.key: r.n for r in latest_per_key(spark, f"{scratch}/out2", ["key"]).collect()}
    assert got == {"a": 3, "b": 1}


def test_user_state_counts_a_hot_key_and_a_null_key(spark, scratch):
    feed = f"{scratch}/feed"
    hot = ["hot"] * 300 + ["x", "y", None, None] + ["hot"] * 50
    rows = [(i % 7, i) for i in range(len(hot))]
    frame = spark.createDataFrame([(k, p) for k, (p, _) in zip(hot, rows)],
                                  "key string, part int")
    frame.repartition(7, "part").write.mode("append").parquet(feed)
    frame.where(F.col("key") == "x").write.mode("append").parquet(feed)
    source = spark.readStream.schema("key string, part int").option(
        "maxFilesPerTrigger", "3").parquet(feed)
    counts.updates_each_batch(keyed_state(source, "key"), f"{scratch}/out", f"{scratch}/cp")
    got = {r.key: r.n for r in latest_per_key(spark, f"{scratch}/out", ["key"]).collect()}
    assert got == {"hot": 350, "x": 2, "y": 1, None: 2}


def test_user_state_steps_once_for_many_keys(spark, scratch, monkeypatch):
    from feedlens.streaming import state

    monkeypatch.setattr(state, "GROUPS", 3)
    batches = [[str(i) for i in range(50)] + [None], ["1", "1", "new", None], ["2"]]
    for n, keys in enumerate(batches):
        spark.createDataFrame([(k,) for k in keys], "key string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = spark.readStream.schema("key string").parquet(f"{scratch}/in")
        query = counts.updates_each_batch(keyed_state(source, "key"), f"{scratch}/out", f"{scratch}/cp")
        # a row of state, and a call, for each group and not for each key
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 3
        written = {r.key: r.n for r in spark.read.parquet(f"{scratch}/out/batch_id={n}").collect()}
        before = [k for b in batches[:n + 1] for k in b]
        assert written == {k: before.count(k) for k in keys}


def test_combining_within_a_task_flushes_and_sums(monkeypatch):
    import pandas as pd

    from feedlens.streaming import state

    monkeypatch.setattr(state, "COMBINE_KEYS", 2)
    batches = [pd.DataFrame({"key": ["a", "b", "a", None]}),
               pd.DataFrame({"key": ["c", "a"]}),
               pd.DataFrame({"key": ["a", None]})]
    out = pd.concat(list(state._combine(iter(batches))))
    assert out["rows"].sum() == 8
    summed = out.groupby("key", dropna=False)["rows"].sum()
    assert summed["a"] == 4 and summed["b"] == 1 and summed["c"] == 1
    assert out[out["key"].isna()]["rows"].sum() == 2


def test_interval_join_row_law_and_legacy_tally(spark):
    from feedlens.plans.access import joined_tally

    t = T0 + dt.timedelta(microseconds=100)
    cases = {"/p1": (1, 0, 0), "/p2": (1, 1, 1), "/p3": (1, 0, 3), "/p4": (2, 3, 2),
             "/p5": (0, 2, 2)}
    rows = []
    for path, (a, b, c) in cases.items():
        for feed, k in [(1, a), (2, b), (3, c)]:
            rows += [(feed, t, f'1.2.3.{feed} - [2024-01-01 00:00:00] "{path}" 200 1 "x"')] * k
    lines = spark.createDataFrame(rows, schemas.ACCESS_LINES)
    req = decode.decode_requests(lines)[0]
    joined = interval_left_join(*[req.where(F.col("feed") == n) for n in (1, 2, 3)])
    per_path = {r.path: (r.rows, r.records) for r in joined.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(1 + F.col("f2").isNotNull().cast("int")).alias("records")).collect()}
    for path, (a, b, c) in cases.items():
        if a:
            assert per_path[path][0] == a * max(b, 1) * max(c, 1)
        else:
            assert path not in per_path
    tally = {r.path: r.joined for r in joined_tally(req).collect()}
    assert tally == {p: rec for p, (_, rec) in per_path.items()}


def test_dedup_counts_exact_and_within_watermark(spark, scratch):
    rows = [("s", "1", T0, '{"value":"2024-01-01 00:00:01;play\\n","timestamp":"2024-01-01 00:00:02","id":"a"}'),
            ("s", "2", T0, '{"value":"2024-01-01 00:00:01;play\\n","timestamp":"2024-01-01 00:00:02","id":"a"}'),
            ("s", "3", T0, '{"value":"2024-01-01 00:00:01;play\\n","timestamp":"2024-01-01 00:00:02"}'),
            ("s", "3", T0, '{"value":"2024-01-01 00:00:01;play\\n","timestamp":"2024-01-01 00:00:02"}'),
            ("s", "4", T0, '{"value":"2024-01-01 00:00:01;stop\\n","timestamp":"2024-01-01 00:00:02","id":"a"}')]
    append_file(spark, f"{scratch}/in", [(r[0], r[1], "k", r[2], r[3]) for r in rows],
                schemas.ENVELOPES)
    for name, within in [("exact", None), ("bounded", ("sent_time", "1 hour"))]:
        good = decode.decode_envelopes(stream_folder(spark, f"{scratch}/in",
                                                     schemas.ENVELOPES))[0]
        agg = counts.distinct_id_counts(good, "event", "id", within)
        counts.snapshot_each_batch(agg, f"{scratch}/{name}", f"{scratch}/cp-{name}")
        got = {r.event: r.n for r in latest_snapshot(spark, f"{scratch}/{name}").collect()}
        assert got == {"play": 3, "stop": 1}, name


def test_streamed_joined_tally_equals_batch_tally(spark, data_dir, scratch):
    from feedlens.plans.access import access_joined_counts
    from feedlens.plans.streams import joined_request_counts_job, joined_tally_so_far

    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, "access_lines")
    stage_in_slices(lines, "arrived_at", 7 * 24 * 3600, f"{scratch}/feed")
    # made-up closing lines, one per feed, far after the data, so every real
    # interval closes
    append_file(spark, f"{scratch}/feed", [
        (n, dt.datetime(2100, 1, 1, 0, 0, n),
         f'0.0.0.0 - [2100-01-01 00:00:00] "/end{n}" 200 0 "-"') for n in (1, 2, 3)],
        schemas.ACCESS_LINES)
    src = stream_folder(spark, f"{scratch}/feed", schemas.ACCESS_LINES, 1)
    feeds = [src.where(F.col("feed") == n) for n in (1, 2, 3)]
    joined_request_counts_job(feeds, "path", AVAILABLE_NOW, f"{scratch}/out", f"{scratch}/cp")
    got = {r.path: r.joined for r in joined_tally_so_far(spark, f"{scratch}/out").collect()
           if not r.path.startswith("/end")}
    want = {r.path: r.joined for r in access_joined_counts(spark, folder).collect()}
    assert got == want


def test_compact_sides(spark):
    from feedlens.operators.relational import compact_sides

    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    got = [r.s for r in df.select(compact_sides(F.col("a"), F.col("b"), F.col("c"))
                                  .alias("s")).collect()]
    assert got == [[1, 3], []]


def test_interval_counts_keep_rows_however_late(spark, scratch):
    feed = f"{scratch}/feed"
    for start in (300, 200, 100, 0):
        append_file(spark, feed, event_rows(["a", "b", "a"], start))
    append_file(spark, feed, event_rows(["a"], 300))
    events = decode.decode_events(stream_folder(spark, feed, schemas.EVENT_LINES, 1))[0]
    counts.window_parts_each_batch(events, "arrived_at", ["event"], f"{scratch}/out", f"{scratch}/cp", "10 seconds")
    assert len(glob.glob(f"{scratch}/out/batch_id=*")) == 5
    got = {((r.window_start - T0).seconds, r.event): r.n
           for r in counts.window_totals(spark, f"{scratch}/out", ["event"]).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (100, "a"): 2, (100, "b"): 1,
                   (200, "a"): 2, (200, "b"): 1, (300, "a"): 3, (300, "b"): 1}


def test_current_ratings_across_batches_and_a_restart(spark, scratch):
    def rate(*rows):
        append_file(spark, f"{scratch}/feed", [(T0 + dt.timedelta(seconds=s), line) for s, line in rows],
                    schemas.RATING_LINES)

    start = spark.createDataFrame([(1, 1, 2.0, None), (1, 2, 3.0, T0 + dt.timedelta(seconds=50))],
                                  "userId int, movieId int, rating float, rated_at timestamp")

    def run():
        live = decode.decode_rating_lines(stream_folder(spark, f"{scratch}/feed", schemas.RATING_LINES, 1))[0]
        keep_current(live, start, f"{scratch}/table", f"{scratch}/cp")
        return sorted((r.userId, r.movieId, r.rating) for r in current_ratings(spark, f"{scratch}/table").collect())

    rate((10, "1:1:1"), (10, "1:2:5"), (10, "1:1:0.5"))
    assert run() == [(1, 1, 1.0), (1, 2, 3.0)]
    rate((5, "1:1:4"), (60, "1:2:4.5"), (1, "2:2:4"))
    assert run() == [(1, 1, 1.0), (1, 2, 4.5), (2, 2, 4.0)]


def test_empty_snapshots_are_skipped_when_asked(spark, scratch):
    feed = f"{scratch}/feed"
    append_file(spark, feed, [(1, T0, "not an event")])
    append_file(spark, feed, event_rows(["x"], 10))
    events = decode.decode_events(stream_folder(spark, feed, schemas.EVENT_LINES, 1))[0]
    counts.snapshot_each_batch(counts.running_counts(events, "event"), f"{scratch}/out",
                               f"{scratch}/cp", skip_empty=True)
    written = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/out/batch_id=*"))
    assert written == ["batch_id=1"]
    counts.snapshot_each_batch(counts.running_counts(
        decode.decode_events(stream_folder(spark, feed, schemas.EVENT_LINES, 1))[0], "event"),
        f"{scratch}/all", f"{scratch}/cp2")
    assert len(glob.glob(f"{scratch}/all/batch_id=*")) == 2


def test_staged_slices_keep_their_partitions_and_rows(spark, scratch):
    rows = event_rows(["a", "b", "c", "d", "e", "f", "g", "h"]) + event_rows(["z"], 8 * 24 * 3600)
    lines = spark.createDataFrame(rows, schemas.EVENT_LINES).repartition(4)
    slices = stage_in_slices(lines, "arrived_at", 7 * 24 * 3600, f"{scratch}/feed")
    assert len(slices) == 2
    assert len(glob.glob(f"{scratch}/feed/*.parquet")) > len(slices)
    staged = spark.read.parquet(f"{scratch}/feed")
    assert sorted(tuple(r) for r in staged.collect()) == sorted(rows)
