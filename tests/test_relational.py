"""Filters, aggregates, joins and set operations on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import relational as rel
from feedlens.plans.access import joined_tally


def test_number_filters(spark):
    nums = rel.integer_range(spark, -5000, 5000)
    n = F.col("n")
    stats = {r["filter"]: (r.c, r.lo, r.hi) for r in rel.filtered_stats(
        nums, "n", {"none": F.lit(True), "even": rel.is_multiple(n, 2), "pos": n >= 0,
                    "three": rel.is_multiple(n, 3), "huge": n > 10**6}, "c", "lo", "hi").collect()}
    assert stats == {"none": (10000, -5000, 4999), "even": (5000, -5000, 4998),
                     "pos": (5000, 0, 4999), "three": (3333, -4998, 4998), "huge": (0, None, None)}


def test_square_stays_exact_and_nulls_on_overflow(spark):
    df = spark.createDataFrame([(5_000_000,), (3_037_000_500,), (None,)], "b bigint")
    got = [r.s for r in df.select(rel.square(F.col("b")).alias("s")).collect()]
    assert got == [25_000_000_000_000, None, None]


def test_joins_and_sets(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v long")
    right = spark.createDataFrame([("a", 10), ("c", 30), ("d", 40)], "k string, w long")
    counts = {how: rel.join_on(left, right, "k", how).count()
              for how in ["inner", "left", "right", "full"]}
    assert counts == {"inner": 3, "left": 4, "right": 4, "full": 5}
    assert [r.k for r in rel.keys_only_in(left, right, "k").collect()] == ["b"]
    assert [r.k for r in rel.keys_only_in(right, left, "k").collect()] == ["d"]
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "n int")
    b = spark.createDataFrame([(2,), (2,), (4,)], "n int")
    assert rel.union_all(a, b).count() == 7
    assert [r.n for r in rel.intersect_distinct(a, b).collect()] == [2]


def test_ordered_concat_and_top_k(spark):
    df = spark.createDataFrame([("g", 2, "b"), ("g", 1, "a"), ("g", 3, "c"), ("h", 1, "z")],
                               "g string, pos int, s string")
    folded = {r.g: r.s for r in rel.ordered_concat(df, ["g"], "pos", "s").collect()}
    assert folded == {"g": "a,b,c", "h": "z"}
    top = rel.global_top_k(df, 2, [F.col("s").desc()]).orderBy("rank").collect()
    assert [(r.rank, r.s) for r in top] == [(1, "z"), (2, "c")]


def test_joined_tally_formula(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 0, 100)
    cases = {"/p1": (1, 0, 0), "/p2": (1, 1, 1), "/p3": (1, 0, 3), "/p4": (2, 3, 2),
             "/p5": (0, 2, 2)}
    rows = []
    for path, (a, b, c) in cases.items():
        for feed, k in [(1, a), (2, b), (3, c)]:
            rows += [(feed, t, path)] * k
    df = spark.createDataFrame(rows, "feed int, arrived_at timestamp, path string")
    got = {r.path: r.joined for r in joined_tally(df).collect()}
    assert got == {"/p1": 1, "/p2": 2, "/p3": 3, "/p4": 24}


def test_broadcast_only_within_row_and_byte_bounds(spark):
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    lookup = spark.createDataFrame([("a", "x" * 100), ("b", None)], "k string, v string")
    assert hinted(rel.broadcast_if_small(lookup))
    assert not hinted(rel.broadcast_if_small(lookup, max_rows=1))
    assert not hinted(rel.broadcast_if_small(lookup, max_bytes=50))
    assert hinted(rel.broadcast_if_small(lookup.limit(0), max_rows=0))
