"""File sources: text lines, whole documents, CSV with a header, raw rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import decode


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def documents(spark: SparkSession, path: str, corpus: str | None = None) -> DataFrame:
    """Whole text files as ``(book_id, corpus, body)``, one row per file.

    The id is a 64-bit hash of the file name; the corpus is ``corpus`` or, when
    not given, the name of the folder holding the file. Empty files give no row.
    Feed the result to ``feedlens.operators.vocab.corpus_lines``.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"))
    folder = F.element_at(F.split(F.col("file"), "/"), -2)
    return raw.select(F.xxhash64("file").alias("book_id"),
                      (F.lit(corpus) if corpus else folder).alias("corpus"), "body")


def csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files read by their header into text columns; rows whose field count
    does not fit the header are dropped, whichever columns are read."""
    return (spark.read.option("header", "true").option("mode", "DROPMALFORMED")
            .option("enforceSchema", "false").csv(path))


def rating_csv_files(spark: SparkSession, path: str, header: str = "userId,movieId,rating,timestamp"
                     ) -> tuple[DataFrame, DataFrame]:
    """Ratings CSV files validated line by line: (typed ratings, rejected lines).

    Header lines and empty lines are skipped; see
    ``feedlens.functions.decode.csv_rating_fields`` for the rules.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("value").alias("line"))
    body = lines.where(~F.col("line").isin("", "\r", header, header + "\r"))
    fields = decode.csv_rating_fields(F.col("line"))
    parsed = body.select("*", *[c.alias(n) for n, c in fields.items()])
    return decode.split_valid(parsed, ["file_name", "userId", "movieId", "rating", "timestamp"],
                              ["file_name", "line"])
