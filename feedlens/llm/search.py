"""Ranked lexical search of a set of queries over all texts, with blocked posting lists."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.store import stored

#: Terms are runs of digits, letters and everything beyond ASCII; the rest becomes a blank.
#: On UTF-8 bytes that needs no decoding. Only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a text taken apart at once.
PIECE = 1 << 20

#: Term weights and frequencies are whole numbers in these units, so sums have no rounding.
UNIT = 1000
#: Half of the length norm is fixed, half grows with the length; frequencies saturate at k = 2.
LENGTH_PERCENT = 50
SATURATION = 2

#: Queries are sent to the tasks in blocks of about this many terms (some 20 bytes each).
QUERY_TERMS = 20_000
#: Cells of the table of documents by query terms that a task indexes at once.
CELLS = 1 << 24
#: Documents in an average block of a posting list.
BLOCK = 64
#: Width of the projected vectors that tell similar documents.
SKETCH = 32


class Queries(NamedTuple):
    """One block of queries: their keys, and the weight of each term (row) in each query (column)."""
    keys: list[int]
    weights: np.ndarray


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of limited length."""
    data = (text or "").encode().translate(TERM_BYTES)
    at = 0
    while at < len(data):
        to = data.find(b" ", at + PIECE)
        to = len(data) if to < 0 else to
        yield data[at:to].split()
        at = to


def _counted(vocabulary: dict[bytes, int]) -> Callable:
    """A function giving each text's number of terms and its counts of the vocabulary's terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                n, counts = 0, Counter()
                for some in terms(text.as_py()):
                    n += len(some)
                    counts.update(map(vocabulary.get, some))
                del counts[None]
                sizes.append(n)
                found.append(counts)
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array([x for c in found for x in part(c)], pa.int32()))
                     for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists],
                                             ["id", "n", "terms", "counts"])

    return run


def posting_blocks(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a posting list's documents in an order with similar ones together; also, where blocks start.

    Every so many documents one is a pivot; each document joins the pivot it is most similar to.
    """
    pivots = sketches[::BLOCK]
    nearest = np.argmax(sketches @ pivots.T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def candidates(table: np.ndarray, weights: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which documents (rows) may reach the score ``least`` of each query (columns).

    ``table`` holds the saturated frequency of each term in each document. No document's
    score exceeds the sum of its terms' highest contributions. So those with none of a
    query's strongest terms can be left out, and only the strongest terms' posting lists
    are gone through. Their blocks are summarised by the highest frequency of every term;
    a block is skipped only when even its summary would score less than ``least``.
    """
    possible = np.zeros((len(table), weights.shape[1]), dtype=bool)
    highest = table.max(axis=0, initial=0)[:, None] * weights
    order = np.argsort(-highest, axis=0)
    ranked = np.take_along_axis(highest, order, axis=0)
    reach = np.cumsum(ranked[::-1], axis=0)[::-1]
    strong = np.zeros_like(weights, dtype=bool)
    np.put_along_axis(strong, order, (reach >= least) & (ranked > 0), axis=0)

    signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (len(weights), SKETCH))
    sketches = table @ (weights.max(axis=1, initial=0).astype(np.float32)[:, None] * signs)
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
    # a list that fits one block is scored outright, which costs no more than its summary
    size = np.count_nonzero(table, axis=0)
    short = np.flatnonzero(strong.any(axis=1) & (size <= BLOCK))
    row, term = np.nonzero(table[:, short])
    if len(row):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        possible[row[first]] = np.logical_or.reduceat(strong[short[term]], first, axis=0)
    for term in np.flatnonzero(strong.any(axis=1) & (size > BLOCK)):
        posting, asking = np.flatnonzero(table[:, term]), np.flatnonzero(strong[term])
        asked = np.flatnonzero(weights[:, asking].any(axis=1))
        order, starts = posting_blocks(sketches[posting])
        posting = posting[order]
        summaries = np.maximum.reduceat(table[np.ix_(posting, asked)], starts, axis=0)
        # doubles hold whole numbers up to 2^53, far above any score, so these bounds are exact
        enough = summaries.astype(np.float64) @ weights[np.ix_(asked, asking)] >= least[asking]
        sizes = np.diff(np.append(starts, len(posting)))
        possible[np.ix_(posting, asking)] |= np.repeat(enough, sizes, axis=0)
    return possible


class Best:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, k: int):
        self.weights, self.k = queries.weights, k
        self.asked = [np.flatnonzero(column) for column in queries.weights.T]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.keys]

    def least(self) -> np.ndarray:
        """What a document must score to enter each query's list."""
        return np.array([max(1, scores[-1]) if len(scores) == self.k else 1 for scores, _ in self.found], np.float64)

    def add(self, ids: np.ndarray, table: np.ndarray, possible: np.ndarray) -> None:
        """Score the documents that are ``possible`` for each query and keep the best."""
        for i, asked in enumerate(self.asked):
            rows = np.flatnonzero(possible[:, i])
            scores = (table[np.ix_(rows, asked)].astype(np.float64) @ self.weights[asked, i]).astype(np.int64)
            hit = scores > 0
            scores = np.append(self.found[i][0], scores[hit])
            names = np.append(self.found[i][1], ids[rows[hit]])
            top = np.lexsort((names, -scores))[:self.k]
            self.found[i] = scores[top], names[top]


def _searched(queries: Queries, documents: int, total: int, k: int) -> Callable:
    """A function giving the best ``k`` documents of a task for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        rows = max(1, CELLS // len(queries.weights))
        for whole in batches:
            # few documents first: what they score lets the others skip blocks
            for at in [0, *range(min(512, rows), whole.num_rows, rows)]:
                batch = whole.slice(at, rows if at else min(512, rows))
                n = batch.column("n").to_numpy()
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // total
                lists = batch.column("terms")
                row = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
                count = batch.column("counts").flatten().to_numpy().astype(np.int64)
                table = np.zeros((len(n), len(queries.weights)), dtype=np.float32)
                table[row, lists.flatten().to_numpy()] = (
                    UNIT ** 3 * count // (UNIT * count + UNIT // 100 * SATURATION * norm[row]))
                best.add(batch.column("id").to_numpy(), table, candidates(table, queries.weights, best.least()))
        found = [(key, name, score) for key, (scores, names) in zip(queries.keys, best.found)
                 for score, name in zip(scores.tolist(), names.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] if found
                                         else [pa.array([], pa.int64())] * 3, ["query", "id", "score"])

    return run


def _search_block(docs: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    """The best ``k`` documents for each of a few queries, as ``query``, ``id`` and ``score``."""
    asked = [(key, {term for some in terms(text) for term in some}) for key, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(found for _, found in asked))))}
    counts = stored(docs.mapInArrow(_counted(vocabulary), "id long, n long, terms array<int>, counts array<int>")
                    .where("n > 0"), "term-counts")
    documents, total = counts.agg(F.count("*"), F.sum("n")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((max(1, len(vocabulary)), len(asked)))
    for i, (_, found) in enumerate(asked):
        for term in map(vocabulary.get, found):
            weights[term, i] = math.floor(UNIT * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))
    table = Queries([key for key, _ in asked], weights)
    return counts.mapInArrow(_searched(table, documents, total or 1, k), "query long, id long, score long")


def search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id_col: str,
           query_text_col: str, k: int = 50) -> DataFrame:
    """Rank all texts for every query by how often they hold its rarer terms.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``: the ``k`` best texts with a
    score above 0, fewer where fewer score. Equal scores go by ascending id. Queries equal in
    id and text count once; queries without terms, null ones included, find nothing. Null and
    empty texts are never found and don't count as documents. Rows with repeated ids are ranked
    row by row, each as a document of its own; rows without an id are left out. Very long texts
    are read whole, in pieces. Other columns are ignored.

    The queries, not the texts, are held in memory, in blocks of limited size; each block goes
    over all texts once. A task keeps ``k`` texts for each query, whatever its input's size.
    """
    asked = stored(queries.select(F.col(f"`{query_id_col}`").alias("query_id"), F.col(f"`{query_text_col}`").alias("text"))
                   .distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    # a term takes two bytes at least, a space included
    blocks = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / (6 * QUERY_TERMS))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .where("id IS NOT NULL")
    parts = []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        parts.append(_search_block(texts, [tuple(row) for row in some], k))
    found = reduce(DataFrame.union, parts)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(asked.select("query", "query_id"), "query").select("query_id", "rank", "id", "score"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each ``benchmark`` item in their words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search(docs, "doc_id", "text", items, "item_id", "text").select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
