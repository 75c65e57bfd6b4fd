"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.arrowtext import Words, mix, shingle_sets, slices
from feedlens.llm.components import components, spanning_links
from feedlens.llm.store import stored

#: 32 bands of 4 coordinates: a pair at similarity 0.75 shares a band with
#: probability 1 - (1 - 0.75^4)^32, above 0.99999.
BANDS, ROWS = 32, 4
#: Buckets of up to so many classes are compared pair by pair, larger ones in blocks
#: of about ``BLOCK`` classes.
PAIRED, BLOCK = 8, 512
_RUN = 1 << 15


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def circulant_minhash(shingles: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signatures from two permutations of the shingle universe.

    The first permutation scatters the shingles over 32-bit positions. The k-th
    coordinate is the least value of the second permutation shifted circularly by
    k places, so no further permutation is ever drawn. ``sizes`` holds each set's
    number of shingles, none of them zero.
    """
    spread = mix(shingles).astype(np.uint32)
    out = np.empty((coordinates, len(sizes)), dtype=np.uint32)
    at = np.cumsum(sizes) - sizes
    stops = np.searchsorted(at, np.arange(_RUN, len(spread) + _RUN, _RUN), "left")
    a = 0
    for b in np.unique(np.append(stops, len(sizes))).tolist():
        if b == a:
            continue
        part = spread[at[a]:at[b - 1] + sizes[b - 1]]
        starts = at[a:b] - at[a]
        for k in range(coordinates):
            out[k, a:b] = np.minimum.reduceat(_second_permutation(part - np.uint32(k)), starts)
        a = b
    return out


def _as_lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketch(width: int, bands: int, rows: int, sets: bool):
    """A task function giving each text's set size, set key and bands or whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, sizes = shingle_sets(Words(part.column("text")), width)
                full = np.flatnonzero(sizes)
                at = (np.cumsum(sizes) - sizes)[full]
                key = np.zeros((part.num_rows, 2), dtype=np.uint64)
                if len(full):
                    key[full, 0] = np.add.reduceat(mix(found), at)
                    key[full, 1] = np.add.reduceat(mix(found ^ np.uint64(0x5851F42D4C957F2D)), at)
                keys = pa.array([k.tobytes() if n else None for k, n in zip(key, sizes)],
                                pa.binary())
                if sets:
                    yield pa.RecordBatch.from_arrays([keys, _as_lists(found, sizes)],
                                                     ["set_key", "shingles"])
                    continue
                codes = np.zeros((part.num_rows, bands), dtype=np.uint64)
                if len(full):
                    signature = circulant_minhash(found, sizes[full], bands * rows)
                    grouped = signature.reshape(bands, rows, -1).astype(np.uint64)
                    code = np.arange(bands, dtype=np.uint64)[:, None] * np.ones_like(grouped[:, 0])
                    for r in range(rows):
                        code = mix(code ^ grouped[:, r]) + np.uint64(r)
                    codes[full] = code.T
                many = np.where(sizes > 0, bands, 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(sizes.astype(np.int64)),
                     keys, _as_lists(codes[sizes > 0].ravel(), many)],
                    ["id", "text_key", "n_shingles", "set_key", "bands"])

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose whole shingle sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(right, "b").join(left, "a")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def common_shingles(flat: np.ndarray, sizes: np.ndarray, width: int = 4096) -> np.ndarray:
    """The number of shingles each two of the given sets share, as a square matrix."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, uses = np.unique(flat, return_inverse=True, return_counts=True)
    shared = uses > 1
    rank = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], rank[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sizes), width), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        total += part @ part.T
    return total


def _block_links(percent: int):
    """A function giving links that connect what is similar within a block of sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.select(["set_key", "shingles"]).combine_chunks()
        keys, lists = table.column(0), table.column(1)
        sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
        both = common_shingles(pc.list_flatten(lists).to_numpy(), sizes)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        pairs = spanning_links(linked)
        return pa.table({"a": keys.take(pa.array(pairs[0])), "b": keys.take(pa.array(pairs[1]))})

    return run


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the least id reachable over links), ``kept`` (the row carries that id)
    and ``first``, true for one id and text of each group even where ids repeat. Null or wordless
    texts link with nothing; a row whose group has no id at all has a null
    ``component_id`` and is kept. Repeated rows and equal texts always share a
    component. Other columns of ``docs`` are ignored.

    Equal shingle sets are folded into one class first, so copies cost one row. The
    classes of a small band bucket are compared pair by pair. A larger bucket is cut
    into blocks; a task compares all sets of two blocks in memory and passes on only
    as many links as connect them, so a bucket is never expanded into its pairs.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    keyed = base.withColumn("text_key", F.xxhash64("text"))
    rows = stored(keyed.mapInArrow(
        _sketch(width, BANDS, ROWS, False),
        "id long, text_key long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    classes = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(F.struct("id", "text_key")).alias("one"), F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n"))
    banded = classes.select("set_key", "one", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    member = stored(banded.join(shared, "band"), "buckets")

    wanted = member.select("one.id", "one.text_key").distinct()
    found = keyed.join(wanted, keyed["id"].eqNullSafe(wanted["id"])
                       & (keyed["text_key"] == wanted["text_key"]), "left_semi").select("text")
    sets = stored(found.mapInArrow(_sketch(width, BANDS, ROWS, True),
                                   "set_key binary, shingles array<long>")
                  .dropDuplicates(["set_key"]), "shingles")

    few = member.where(F.col("members") <= PAIRED).select("band", "set_key", "n")
    other = few.select("band", F.col("set_key").alias("b"), F.col("n").alias("m"))
    pairs = (few.withColumnRenamed("set_key", "a").join(other, "band")
             .where((F.col("a") < F.col("b"))
                    & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
             .select("a", "b").distinct())
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    many = (member.where(F.col("members") > PAIRED)
            .select("band", "set_key", own.alias("i"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("j"))
            .select("band", "set_key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
            .join(sets, "set_key")
            .groupBy("band", "i", "j").applyInArrow(_block_links(percent), "a binary, b binary"))
    groups = components(_similar(pairs, sets, percent).union(many), "a", "b")
    member_of = (rows.select("id", "text_key", "n_shingles", "set_key")
                 .join(groups, rows["set_key"] == groups["node"], "left")
                 .select("id", "text_key", "n_shingles", F.coalesce("root", "set_key").alias("root")))
    place = F.struct(F.col("id").isNull(), "id", "text_key")
    least = member_of.where("root IS NOT NULL").groupBy("root").agg(F.min(place).alias("least"))
    alone = F.col("root").isNull()
    return (member_of.join(least, "root", "left")
            .select("id", "text_key", "n_shingles",
                    F.when(alone, F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
                    (alone | place.eqNullSafe(F.col("least"))).alias("first"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table over five-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
