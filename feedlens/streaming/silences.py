"""Live alerts for channels that have sent nothing for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.streaming import runner

CHANNEL = ["source", "channel"]
STATE = "source string, channel string, last long, alerted boolean"


def _next_state(batch: DataFrame, before: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The last arrival of each channel after a batch, and the alerts to raise or withdraw.

    No pause longer than the limit fits inside a slice of time that wide. So a batch is folded
    to the first and last arrival of each channel and slice before anything is put in order.
    """
    t = F.unix_micros("arrived_at")
    slices = (batch.where("arrived_at IS NOT NULL").groupBy(*CHANNEL, F.floor(t / F.lit(limit)).alias("slice"))
              .agg(F.min(t).alias("first"), F.max(t).alias("last")))
    known = F.max(F.when(F.col("alerted").isNotNull(), F.col("last"))).over(Window.partitionBy(*CHANNEL))
    points = (slices.select(*CHANNEL, "first", "last", F.lit(None).cast("boolean").alias("alerted"))
              .union(before.select(*CHANNEL, "last", "last", "alerted")).withColumn("known", known)
              # arrivals older than what the channel had sent before tell nothing new
              .where("known IS NULL OR alerted IS NOT NULL OR last > known"))
    order = Window.partitionBy(*CHANNEL).orderBy("last")
    points = points.crossJoin(points.agg(F.max("last").alias("present"))).select(
        *CHANNEL, "last", "alerted", F.greatest("first", "known").alias("first"), F.lag("last").over(order).alias("since"),
        F.coalesce(F.lag("alerted").over(order), F.lit(False)).alias("told"), F.lead("last").over(order).isNull().alias("newest"),
        "present")
    silent = F.col("present") - F.col("last") > limit
    state = points.where("newest").select(*CHANNEL, "last", silent.alias("alerted"))
    paused = F.col("first") - F.col("since") > limit
    alerts = (points.where(paused != F.col("told")).select(*CHANNEL, "since", F.col("told").alias("withdrawn"))
              .union(points.where(F.col("newest") & silent & ~F.coalesce("alerted", F.lit(False)))
                     .select(*CHANNEL, "last", F.lit(False))))
    return state, alerts


def alert_silences(arrivals: DataFrame, out: str, checkpoint: str, limit_seconds: int = 300,
                   trigger: str = runner.AVAILABLE_NOW):
    """Raise an alert for every channel that stays silent for more than the limit.

    ``arrivals`` is a stream of ``source``, ``channel`` and ``arrived_at``. The newest arrival of
    any channel tells the time, so a silence shows while it lasts, as long as anything else
    arrives. After each batch one row per channel is stored below ``out``, with its alerts beside
    it. A batch starts from the rows of the one before, so one that is tried again or follows a
    restart raises nothing twice. An alert is withdrawn when the channel turns out to have been
    sending: its lines were only read later than those of others.
    """
    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        before = (spark.read.schema(STATE).parquet(f"{out}/state/{batch_id - 1}") if batch_id
                  else spark.createDataFrame([], STATE))
        state, alerts = _next_state(batch, before, limit_seconds * 1_000_000)
        state.write.mode("overwrite").parquet(f"{out}/state/{batch_id}")
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    return runner.run(arrivals.writeStream.foreachBatch(write), checkpoint, trigger)


def silence_alerts(spark: SparkSession, out: str, limit_seconds: int = 300) -> DataFrame:
    """The alerts raised so far and not withdrawn."""
    since = F.timestamp_micros("since")
    return (spark.read.parquet(f"{out}/alerts").groupBy(*CHANNEL, "since").agg(F.max("withdrawn").alias("withdrawn"))
            .where("NOT withdrawn").select(*CHANNEL, since.alias("silent_since"),
                                           (since + F.make_interval(secs=F.lit(limit_seconds))).alias("alert_at")))
