"""Reading the raw tables, as batch DataFrames or as streams.

Every raw table is read with its declared schema (``feedlens.schemas``), never
by inference, so a damaged or drifting file fails loudly instead of silently
changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens import schemas
from feedlens.session import use_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` stored as Parquet in ``folder``."""
    use_utc(spark)
    schema = schema or schemas.RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a file stream.

    The table may be one file ``name.parquet`` or a folder of that name with part
    files; new part files are picked up as they appear. ``max_files_per_trigger``
    caps each micro-batch.
    """
    use_utc(spark)
    schema = schema or schemas.RAW_TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern, because a stream cannot start from the path of a single file
    return reader.parquet(f"{folder}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Read every file of ``folder`` as a stream, oldest file first."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def feed_stream(spark: SparkSession, fmt: str = "socket",
                options: dict[str, str] | None = None) -> DataFrame:
    """An unbounded feed of text lines from any Structured Streaming source.

    ``fmt`` and ``options`` go straight to ``readStream`` (``socket`` with host
    and port, ``text`` with a path, ``kafka`` with its servers and topic when
    its connector is installed). The result has one string column ``value``;
    sources that deliver bytes have the payload cast to text.
    """
    use_utc(spark)
    df = spark.readStream.format(fmt).options(**(options or {})).load()
    if "value" in df.columns and dict(df.dtypes)["value"] == "binary":
        return df.selectExpr("CAST(value AS STRING) AS value", *[
            c for c in df.columns if c != "value"])
    return df
