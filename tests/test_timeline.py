"""Joins by time against comparing every two rows, however time is sliced."""

import datetime as dt
import random

import pytest

from feedlens.operators import timeline

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("seconds", [1, 7, 100_000])
def test_newest_earlier_row(spark, monkeypatch, seconds):
    monkeypatch.setattr(timeline, "GROUP", 3)
    rng = random.Random(seconds)
    left = [(i, rng.choice([None, rng.randrange(400), 5, 777_777])) for i in range(80)]
    right = [(rng.choice([None, *range(20, 300, 20), 20.5, 150_000]), rng.choice("abc"), rng.choice([1, 2, None])) for _ in range(60)]
    rows = timeline.asof_join(
        spark.createDataFrame([(i, at(t), "x") for i, t in left + left[:9]], "id int, t0 timestamp, value string"),
        spark.createDataFrame([(at(t), v, f) for t, v, f in right], "t1 timestamp, value string, feed int"),
        "t0", "t1", ["value", "feed"], seconds).collect()
    assert len(rows) == len(left) + 9
    for r in rows:
        t = dict(left)[r.id]
        before = [x for x in right if None not in (t, x[0]) and x[0] <= t]
        newest = max((x[0] for x in before), default=None)
        want = min(((v, f is not None, f) for s, v, f in before if s == newest), default=None)
        assert (r.matched and (r.matched.t1, r.matched.value, r.matched.feed)) == (want and (at(newest), want[0], want[2]))


@pytest.mark.parametrize("seconds", [1, 7, 100_000])
def test_every_interval_around_a_point_once(spark, seconds):
    rng = random.Random(3)
    points = [(i, rng.choice([None, rng.randrange(300)])) for i in range(90)]
    spans = [(i, s, s + rng.choice([0, 1, 3, 14, 250])) for i, s in enumerate(rng.randrange(300) for _ in range(40))]
    got = timeline.interval_join(
        spark.createDataFrame([(i, at(t)) for i, t in points], "id int, t timestamp"),
        spark.createDataFrame([(i, at(a), at(b)) for i, a, b in spans] + [(99, None, at(5))], "span int, a timestamp, b timestamp"),
        "t", "a", "b", seconds).select("id", "span").collect()
    assert sorted(map(tuple, got)) == sorted((i, j) for i, t in points for j, a, b in spans if t is not None and a < t < b)
