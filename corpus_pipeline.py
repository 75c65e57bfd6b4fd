"""Cleans the ``documents`` table for training, stage by stage, and encodes what is left.

Every stage takes the session, the documents left so far and the folder of the tables, and
returns a table. What one stage returns is written as Parquet and read by the next.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.bpe import encode_documents
from feedlens.llm.decontaminate import benchmark_matches
from feedlens.llm.linededup import remove_repeated_passages
from feedlens.llm.neardup import near_duplicates
from feedlens.llm.toxicity import fit_toxicity, score_toxicity
from feedlens.session import new_run_dir


def _row_keys(id_col: str, key: Column) -> list[Column]:
    """An id that may be null or repeated, with its text's hash, as two joinable columns."""
    return [F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias("_id"), key.alias("_key")]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that a model fitted on ``labels`` holds for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", model, "_score").where("_score < 0.5").drop("_score")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents that consist of nothing else.

    ``n_chars`` follows the text where that changes.
    """
    found = remove_repeated_passages(docs, "doc_id", "text").where("removed_lines = 0 OR trim(text) <> ''")
    changed = F.col("removed_lines") > 0
    new = {"text": F.col("text"),
           "n_chars": F.when(changed, F.length("text").cast("long")).otherwise(F.col("record.n_chars"))}
    return found.select([new.get(c, F.col(f"record.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the least id."""
    first = near_duplicates(docs, "doc_id", "text").where("first").select(
        *_row_keys("id", F.col("text_key"))).distinct()
    return (docs.select("*", *_row_keys("doc_id", F.xxhash64("text")))
            .join(first, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"]).drop("_id", "_key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the documents that hold a benchmark question."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = benchmark_matches(docs, items, "doc_id", "text", "item_id", "text").select(
        *_row_keys("id", F.col("text_key"))).distinct()
    return (docs.select("*", *_row_keys("doc_id", F.xxhash64("text")))
            .join(leaks, ["_id", "_key"], "left_anti").drop("_id", "_key"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the documents left; the vocabulary is that in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(docs, "doc_id", "text", ranks).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder`` and return what the last one gives."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
