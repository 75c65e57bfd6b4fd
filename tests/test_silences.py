"""Silence alerts, whatever batches the arrivals come in."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from feedlens.sources.tables import stream_folder
from feedlens.streaming.silences import alert_silences, silence_alerts

T0 = dt.datetime(2024, 1, 1)
SCHEMA = StructType().add("source", "string").add("channel", "string").add("arrived_at", "timestamp")


def expected(rows, limit):
    present = max(t for _, _, t in rows)
    out = set()
    for source, channel in {r[:2] for r in rows}:
        times = sorted({t for s, c, t in rows if (s, c) == (source, channel)})
        for t, after in zip(times, [*times[1:], None]):
            if (after or present) - t > limit:
                out.add((source, channel, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t + limit)))
    return out


@pytest.mark.parametrize("by", ["time", "source"])
def test_one_alert_per_silence_over_batches_and_restarts(spark, scratch, by):
    rng = random.Random(4)
    rows = [(s, c, t) for s, c, odds in [("a", "1", 0.5), ("a", "2", 0.06), ("b", "", 0.03)] for t in range(0, 600)
            if rng.random() < odds and not (s == "b" and t > 300)]
    rows += [("a", "2", 200), ("a", "2", 210), ("c", "x", 5)] + rows[:40]
    # by source, the second one lags far behind the first when its lines are read
    key = (lambda r: r[2] // 100) if by == "time" else (lambda r: ("abc".index(r[0]), r[2] // 300))
    for n, part in enumerate(sorted({key(r) for r in rows})):
        own = [(s, c, T0 + dt.timedelta(seconds=t)) for s, c, t in rows if key((s, c, t)) == part]
        spark.createDataFrame(own, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if n % 2:  # a run stops here; the next one goes on from its checkpoint
            alert_silences(stream_folder(spark, f"{scratch}/in", SCHEMA, 1), f"{scratch}/out", f"{scratch}/ck", 10)
    alert_silences(stream_folder(spark, f"{scratch}/in", SCHEMA, 1), f"{scratch}/out", f"{scratch}/ck", 10)
    got = [tuple(r) for r in silence_alerts(spark, f"{scratch}/out", 10).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 10)
    raised = spark.read.parquet(f"{scratch}/out/alerts").where("NOT withdrawn")
    assert raised.count() == raised.select("source", "channel", "since").distinct().count()


def test_an_alert_comes_during_the_silence(spark, scratch):
    rows = [("a", "1", T0), ("a", "2", T0), ("a", "2", T0 + dt.timedelta(seconds=11))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in")
    alert_silences(stream_folder(spark, f"{scratch}/in", SCHEMA), f"{scratch}/out", f"{scratch}/ck", 10)
    assert {r.channel for r in silence_alerts(spark, f"{scratch}/out", 10).collect()} == {"1", "2"}
