"""Toxicity scores from logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedlens.llm.arrowtext import Words, mix, slices

#: Features are hashed into 2^18 coordinates, which also bounds the model's size.
BITS = 18
#: The most labelled texts a model is fitted on.
SAMPLE = 20_000
#: Rate, its offset, and the L1 and L2 penalties of the FTRL-proximal updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 20.0, 0.0
EPOCHS = 4
#: Toxic texts are the rarer class; each counts as so many others.
TOXIC_WEIGHT = 3.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and coordinate of every word, word pair, and pair with one word between."""
    rows, found = [words.row], [mix(words.hash)]
    for gap in (1, 2):
        same = words.row[gap:] == words.row[:-gap] if len(words.row) > gap else np.zeros(0, bool)
        a, b = words.hash[:-gap][same], words.hash[gap:][same]
        rows.append(words.row[gap:][same])
        found.append(mix(a * np.uint64(2 * gap + 1) + mix(b)))
    at = np.concatenate(found) >> np.uint64(64 - BITS)
    return np.concatenate(rows), at.astype(np.int64)


def fit_ftrl(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept by FTRL-proximal steps, one text at a time.

    Each coordinate has its own learning rate, falling with the gradients it has seen,
    and stays exactly zero until they outweigh the L1 penalty.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, label in zip(texts, toxic):
            w = weights(z[at], n[at])
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            slope *= TOXIC_WEIGHT if label else 1.0
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(z, n)
    return w[:-1].astype(np.float32), float(w[-1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = []
    for batch in batches:
        for part in slices(batch, "text"):
            row, at = features(Words(part.column("text")))
            keys = np.unique(row * (1 << BITS) + at)
            cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) << BITS)
            for i, (order, toxic) in enumerate(zip(part.column("order").to_pylist(),
                                                   part.column("toxic").to_pylist())):
                own = (keys[cuts[i]:cuts[i + 1]] & ((1 << BITS) - 1)).astype(np.int32)
                found.append((order, toxic, np.append(own, np.int32(1 << BITS))))
    found.sort(key=lambda x: x[0])
    if found:
        w, base = fit_ftrl([x[2] for x in found], np.array([x[1] for x in found], dtype=float))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(w[at], base).astype(np.float64))],
            ["at", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                 label_col: str) -> tuple[np.ndarray, float]:
    """Fit on the texts of up to ``SAMPLE`` labelled ids, drawn by a hash of the id.

    ``labels`` has ``id_col`` and a 0/1 ``label_col``; null ids or labels and ids with
    both labels are left out, repeated labels count once. Without usable labels the
    model is empty and scores every text the same.
    """
    ids = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("toxic"))
           .where("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id")
           .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
           .where("toxic = other").select("id", "toxic", F.xxhash64("id").alias("order"))
           .orderBy("order", "id").limit(SAMPLE))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(ids), "id").select("order", "text", "toxic")
            .repartition(1).mapInArrow(_fit, "at long, weight double").collect())
    weights = np.zeros(1 << BITS, dtype=np.float32)
    base = 0.0
    for at, weight in rows:
        if at < 0:
            base = weight
        else:
            weights[at] = weight
    return weights, base


def score_toxicity(docs: DataFrame, text_col: str, model: tuple[np.ndarray, float],
                   score_col: str) -> DataFrame:
    """Add the probability that a text is toxic to every row; null counts as empty.

    A feature counts once however often the text has it. A column already named
    ``score_col`` is replaced.
    """
    weights, base = model
    at = np.flatnonzero(weights)
    values = weights[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[at] = values
        for batch in batches:
            for part in slices(batch, text_col):
                row, found = features(Words(part.column(text_col)))
                known = table[found] != 0
                keys = np.unique(row[known] * (1 << BITS) + found[known])
                total = np.bincount(keys >> BITS, weights=table[keys & ((1 << BITS) - 1)],
                                    minlength=part.num_rows) + base
                score = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*names, score_col])

    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c != score_col])
    names = docs.columns
    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))


def in_fold(id_col: str, folds: int, fold: int):
    """Whether the CRC-32 of an id's decimal text leaves the given remainder; null: never."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of the labels is held out from fitting."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)), "doc_id", "text", "toxic")
    return score_toxicity(docs, "text", model, "score").select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
