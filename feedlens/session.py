"""Session-level helpers: time zone, shared storage and parallelism."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every time in the raw feeds is UTC, and the wire formats carry no zone, so
    parsing and formatting must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, snapshots, stored tables and saved models go below it,
    because every executor and a restarted driver can reach it.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can reach (for example an HDFS or object-store path)."
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/feedlens/{job}/{uuid.uuid4().hex}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in too few partitions.

    A small table or a handful of large rows (whole books, say) can sit in one
    input split; the expensive per-row work that follows (regex validation,
    tokenizing) would then run in a single task. Rows pass through a one-element
    array after the exchange, which keeps the optimizer from moving that work
    back below it, into the few input tasks. Inputs that already have enough
    partitions pass through as they are, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target).select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")
