"""Exact quantiles against a sort; stored summaries against whole periods."""

import datetime as dt
import math
import random

import pytest

from feedlens.operators.quantiles import add_day_summaries, exact_quantiles, period_summaries


@pytest.mark.parametrize("bits", [2, 12])
def test_exact_quantiles_equal_a_sort(spark, bits):
    rng = random.Random(bits)
    draws = {"ties": lambda: rng.choice([7, 7, 7, 9]), "signed": lambda: rng.randrange(-50, 50), None: lambda: 0,
             "wide": lambda: rng.choice([-2 ** 63, 2 ** 63 - 1, rng.randrange(-2 ** 62, 2 ** 62)]), "one": lambda: 5_000_000}
    values = {g: [draw() for _ in range(1 if g == "one" else rng.randrange(3, 90))] for g, draw in draws.items()}
    rows = [(g, v, 1) for g, vs in values.items() for v in vs] + [("nulls", None, 1)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v long, n int"), "g", "v", "n", [0, 25, 75, 100], bits)
    want = {(g, *[sorted(vs)[max(1, math.ceil(len(vs) * p / 100)) - 1] for p in (0, 25, 75, 100)]) for g, vs in values.items()}
    assert {tuple(r) for r in got.collect()} == want


def test_quantiles_of_nothing(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, v long, n int"), "g", "v", "n", [50]).count() == 0


def test_periods_from_stored_days_with_late_records(spark, scratch):
    rng = random.Random(2)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in (0, 1, 2, 5, 9)]
    rows = [(rng.choice(days) + dt.timedelta(seconds=rng.randrange(86400)), f"10.0.{rng.randrange(30)}.{rng.randrange(60)}",
             int(rng.expovariate(0.001))) for _ in range(20_000)]
    table = spark.createDataFrame(rows + [(None, "x", 1)], "t timestamp, ip string, size long")
    on_time, late = table.randomSplit([0.9, 0.1], 1)
    add_day_summaries(on_time, "t", "ip", "size", scratch)
    for _ in range(2):  # a batch that is tried again counts once
        add_day_summaries(late, "t", "ip", "size", scratch, batch_id=1)
    got = period_summaries(spark, scratch, lengths=(1, 4)).collect()
    assert {(r.day, r.days) for r in got} == {(d.date(), n) for d in days for n in (1, 4)}
    for r in got:
        own = [x for x in rows if 0 <= (r.day - x[0].date()).days < r.days]
        assert r.n == len(own) and r.distinct == pytest.approx(len({x[1] for x in own}), rel=0.05)
        for value, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert sum(x[2] < value for x in own) / len(own) <= q + 0.02
            assert sum(x[2] <= value for x in own) / len(own) >= q - 0.02
    some = period_summaries(spark, scratch, days[1].date(), days[3].date(), lengths=(1, 4)).collect()
    assert {tuple(r)[:3] for r in some} == {tuple(r)[:3] for r in got if days[1].date() <= r.day <= days[3].date()}
