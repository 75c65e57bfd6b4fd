"""Sinks: rejects tables, per-batch snapshots, text, CSV and envelope exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import new_run_dir


def write_rejects(rejects: DataFrame, path: str | None = None, job: str = "rejects") -> str:
    """Store rejected input rows as Parquet and return where they went."""
    path = path or new_run_dir(rejects.sparkSession, job) + "/rejects"
    rejects.write.mode("overwrite").parquet(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, for jobs that read it several times."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_decoded(parsed: DataFrame, valid_cols: list[str], reject_cols: list[str],
                  path: str, flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """Store a decode in one pass: typed rows and rejected raw rows go to one Parquet
    table partitioned by ``flag`` (columns a side does not use are null), so the
    raw input is read and parsed once. Returns (typed rows, rejects) read back.
    """
    cols = list(dict.fromkeys(valid_cols + reject_cols))
    ok = F.col(flag)
    out = parsed.select(
        *[(F.col(c) if c in valid_cols and c in reject_cols
           else F.when(ok if c in valid_cols else ~ok, F.col(c))).alias(c) for c in cols],
        ok.alias(flag))
    out.write.mode("overwrite").partitionBy(flag).parquet(path)
    stored = parsed.sparkSession.read.schema(out.schema).parquet(path)
    return (stored.where(F.col(flag)).select(*valid_cols),
            stored.where(~F.col(flag)).select(*reject_cols))


def write_snapshot(batch: DataFrame, batch_id: int, folder: str, fmt: str = "parquet",
                   skip_empty: bool = False) -> bool:
    """Write one micro-batch's result to ``folder/batch_id=N``, replacing any earlier
    attempt of the same batch, so a retried batch never duplicates output.

    With ``skip_empty`` an empty batch writes nothing. Returns whether it wrote.
    Every partition is written by the executors that hold it; nothing passes
    through the driver.
    """
    if skip_empty and batch.isEmpty():
        return False
    batch.write.mode("overwrite").format(fmt).save(f"{folder}/batch_id={batch_id}")
    # then record it as complete; every batch has a pointer of its own, so readers
    # never meet a moment without one
    batch.sparkSession.createDataFrame([(batch_id,)], "batch_id long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/_complete/{batch_id}")
    return True


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the latest complete snapshot written below ``folder``.

    The batch id comes from the one-row markers written after each snapshot, so
    finding it does not touch the (possibly many) snapshots.
    """
    last = (spark.read.schema("batch_id long").parquet(f"{folder}/_complete/*")
            .agg(F.max("batch_id")).first()[0])
    return spark.read.parquet(f"{folder}/batch_id={last}")


def latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """For update-mode snapshots: per key, the row from the latest batch that wrote it."""
    snaps = spark.read.parquet(folder)
    values = [c for c in snaps.columns if c not in keys and c != "batch_id"]
    latest = snaps.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def write_lines(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a one-string-column table (plus partition columns) as text files, LF after each row."""
    writer = lines.write.mode("overwrite").option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def export_lines(lines: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write lines as text files below ``path/text`` and return them, one row per line.

    The encoded rows are stored once as a table and the text files written from
    it. The table is what is returned: a text file cannot tell an LF inside a
    line from the end of the line.
    """
    lines.write.mode("overwrite").parquet(f"{path}/rows")
    rows = lines.sparkSession.read.schema(lines.schema).parquet(f"{path}/rows")
    write_lines(rows, f"{path}/text", partition_by)
    return rows


def write_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Headerless (by default) CSV export; nulls become empty fields and text keeps
    its leading and trailing spaces, so the files read back to the same values."""
    (df.write.mode("overwrite").option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n").csv(path))
    return path


def write_by_key(records: DataFrame, path: str, key_col: str, shards: int | None = None
                 ) -> str:
    """Write records grouped by key: each key's records land together in one of
    ``shards`` output files (default: one per core), sorted by key within the
    file, like a sharded stream that hashes partition keys to shards."""
    shards = shards or records.sparkSession.sparkContext.defaultParallelism
    (records.repartition(shards, key_col).sortWithinPartitions(key_col)
     .write.mode("overwrite").parquet(path))
    return path


def console(df: DataFrame, rows: int = 10):
    """Preview the first rows of every micro-batch on the console."""
    return df.writeStream.format("console").option("numRows", rows).option("truncate", "false")
