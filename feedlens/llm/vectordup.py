"""Near-duplicate embeddings by cross-polytope hashing and exact cosine similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import components, spanning_links
from feedlens.llm.store import stored

#: Hash tables, and cross-polytope hashes that together name a bucket of a table.
TABLES, HASHES = 10, 2
#: Groups of up to so many vectors are compared pair by pair, larger ones in blocks.
PAIRED, BLOCK = 8, 1024
SIMILARITY = 0.93


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, width)


def buckets(x: np.ndarray) -> np.ndarray:
    """Bucket codes of unit vectors, three for every table.

    Each hash turns a vector by three rounds of random signs and a Hadamard transform
    and takes the nearest axis, signed. A vector goes into the bucket of its hashes and
    into the two next likely ones, where one hash takes its second nearest axis.
    """
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    wide = np.zeros((len(x), width), dtype=np.float32)
    wide[:, :x.shape[1]] = x
    signs = np.random.default_rng(width).choice(
        np.array([-1, 1], dtype=np.float32), (TABLES, HASHES, 3, width))
    out = []
    for table in range(TABLES):
        near, next_near = [], []
        for h in range(HASHES):
            turned = wide
            for sign in signs[table, h]:
                turned = hadamard(turned * sign) / np.float32(np.sqrt(width))
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = np.take_along_axis(turned, order, axis=1)
            first = np.abs(value).argmax(axis=1)
            axis = 2 * order + (value < 0)
            near.append(axis[np.arange(len(x)), first])
            next_near.append(axis[np.arange(len(x)), 1 - first])
        for probe in (None, 0, 1):
            code = np.full(len(x), table, dtype=np.int64)
            for h in range(HASHES):
                code = code * (2 * width) + (next_near[h] if probe == h else near[h])
            out.append(code)
    return np.stack(out, axis=1)


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of a column of lists of one length, and which rows have a direction."""
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    x = flat.reshape(len(column), -1)
    size = np.abs(x).max(axis=1, initial=0)
    good = np.isfinite(size) & (size > 0)
    x = np.where(good[:, None], x, 0) / np.where(good, size, 1)[:, None]
    norm = np.sqrt((x * x).sum(axis=1))
    return x / np.where(good, norm, 1)[:, None], good


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            lists = batch.column("vector")
            lengths = np.array([len(v) if v.is_valid else 0 for v in lists])
            keys: list[bytes | None] = [None] * len(lists)
            codes: list[np.ndarray | None] = [None] * len(lists)
            for length in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == length)
                raw = lists.take(pa.array(rows))
                unit, good = _unit(raw)
                found = buckets(unit)
                values = np.asarray(raw.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
                values = values.reshape(len(rows), length) + 0.0
                for i, row in enumerate(rows.tolist()):
                    if good[i]:
                        keys[row] = hashlib.blake2b(values[i].tobytes(), digest_size=16).digest()
                        codes[row] = found[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), lists, pa.array(keys, pa.binary()),
                 pa.array(codes, pa.list_(pa.int64()))], ["id", "label", "vector", "key", "codes"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both vectors, the ends of those similar enough."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("x")).to_numpy()
        for length in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == length))
            x, y = _unit(part.column("x"))[0], _unit(part.column("y"))[0]
            yield part.select(["a", "b"]).filter(pa.array((x * y).sum(axis=1) >= SIMILARITY))


def _connect_block(table: pa.Table) -> pa.Table:
    x, _ = _unit(table.column("vector").combine_chunks())
    ends = spanning_links(x @ x.T >= SIMILARITY)
    node = table.column("node").combine_chunks()
    return pa.table({"a": node.take(pa.array(ends[0])), "b": node.take(pa.array(ends[1]))})


def _count_block(table: pa.Table) -> pa.Table:
    """Links of each vector to those of the other block, or of its own if there is one."""
    x, _ = _unit(table.column("vector").combine_chunks())
    own, i, j = (table.column(c).to_numpy() for c in ("own", "i", "j"))
    linked = x @ x.T >= SIMILARITY
    np.fill_diagonal(linked, False)
    if i[0] != j[0]:
        linked &= own[:, None] != own[None, :]
    return pa.table({"node": table.column("node"),
                     "links": pa.array(linked @ table.column("copies").to_numpy().astype(np.int64))})


def _blocked(members: DataFrame, group: str) -> DataFrame:
    """Give each member of a group a block, and one row for every pair of blocks it is in."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return (members.where(F.col("members") > PAIRED)
            .select(group, "node", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))


def _paired(members: DataFrame, group: str, nodes: DataFrame) -> DataFrame:
    """The similar pairs within small groups, each once."""
    few = members.where(F.col("members") <= PAIRED)
    left, right = nodes.select("node", "vector"), nodes.select("node", "vector")
    pairs = (few.select(group, F.col("node").alias("a")).join(few.select(group, F.col("node").alias("b")), group)
             .where("a < b").select("a", "b").distinct())
    return (pairs.join(left.toDF("a", "x"), "a").join(right.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(_similar, "a binary, b binary"))


def similar_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Link vectors of one label whose cosine similarity is 0.93 or more.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the least id reachable over links) and ``kept`` (the row carries that
    id). Rows with a null label, or a vector that is null, empty, zero or holds null or
    non-finite components, link with nothing; vectors of different lengths never link.
    Repeated rows count as separate vectors.

    Equal vectors of a label are one node. Buckets only have to find the components:
    links are then counted within each component, block against block, so every pair is
    compared once and no pair leaves its task.
    """
    rows = stored(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
        .mapInArrow(_hash_vectors, "id long, label string, vector array<double>, key binary, codes array<long>")
        .withColumn("node", F.unhex(F.when(F.col("label").isNotNull(), F.concat(
            F.hex("key"), F.substring(F.md5("label"), 1, 16))))), "vectors")
    nodes = stored(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("vector").alias("vector"), F.first("codes").alias("codes"), F.first("label").alias("label"),
        F.count("*").alias("copies"), F.min("id").alias("least")), "nodes")
    placed = nodes.select("node", F.explode("codes").alias("code"), "label", F.size("vector").alias("width"))
    placed = placed.select("node", F.xxhash64("code", "label", "width").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(placed.join(shared, "bucket"), "vector-buckets")
    large = (_blocked(members, "bucket").join(nodes.select("node", "vector"), "node")
             .groupBy("bucket", "i", "j").applyInArrow(_connect_block, "a binary, b binary"))
    groups = components(_paired(members, "bucket", nodes).union(large), "a", "b")

    sizes = groups.groupBy("root").agg((F.count("*") + 1).alias("members"))
    whole = stored(groups.union(groups.select("root", "root").distinct()).distinct().join(sizes, "root"), "groups")
    pairs = _paired(whole, "root", nodes)
    ends = pairs.union(pairs.select("b", "a")).toDF("node", "other")
    few = (ends.join(nodes.select(F.col("node").alias("other"), "copies"), "other")
           .select("node", F.col("copies").alias("links")))
    many = (_blocked(whole, "root").join(nodes.select("node", "vector", "copies"), "node")
            .groupBy("root", "i", "j").applyInArrow(_count_block, "node binary, links long"))
    links = few.union(many).groupBy("node").agg(F.sum("links").alias("links"))
    least = (whole.join(nodes.select("node", "least"), "node").groupBy("root").agg(F.min("least").alias("component")))
    known = (nodes.select("node", "copies", "least").join(links, "node", "left")
             .join(whole.select("node", "root"), "node", "left").join(least, "root", "left")
             .select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "least").alias("component_id")))
    return (rows.select("id", "node").join(known, "node", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate groups of the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding",
                           "label").withColumnRenamed("id", "vec_id")
