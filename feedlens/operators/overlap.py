"""Which items share the largest part of their members: a similarity join that counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Members with more items than this may be among the busiest.
PART = 1_000
#: So many of the members with the most items are kept as bits beside each item.
MASKED = 8
#: Items are dealt into so many blocks, and each two blocks are compared in one task.
BLOCKS = 8
#: More blocks are made where one would hold more items and members than this.
BLOCK_ROWS = 2_000_000
#: Shared members that a task lists at once.
LISTED = 1_000_000


def _first_per_item(item: np.ndarray, other: np.ndarray, common: np.ndarray, overlap: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` closest others of every item stand; ``item`` is sorted."""
    # one sort by item and roughly by overlap leaves few rows to order exactly
    rough = (item << 31) + ((1 - overlap) * (1 << 30)).astype(np.int64)
    ends = np.searchsorted(item, item, "right")
    kth = np.sort(rough)[np.minimum(np.searchsorted(item, item) + k, ends) - 1]
    near = np.flatnonzero(rough <= kth)
    near = near[np.lexsort((other[near], -common[near], -overlap[near], item[near]))]
    return near[np.arange(len(near)) - np.searchsorted(item[near], item[near]) < k]


def _closest_in_blocks(k: int, listed: int) -> Callable[[pa.Table], pa.Table]:
    """A function that finds, for each item of one block, the ``k`` closest of another block.

    Its table has a row for each ``item`` and ``member`` of both blocks, ``own`` in the first,
    with the ``size`` and ``mask`` of the item.
    """
    def run(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        names, at, item = np.unique(table["item"].to_numpy(), return_index=True, return_inverse=True)
        size, mask = table["size"].to_numpy()[at], table["mask"].to_numpy()[at]
        member = np.unique(table["member"].to_numpy(), return_inverse=True)[1]
        others = item[~own][np.argsort(member[~own], kind="stable")]
        held = np.bincount(member[~own], minlength=len(own))
        first = np.cumsum(held) - held
        order = np.argsort(item[own], kind="stable")
        item, member = item[own][order], member[own][order]
        shared = np.cumsum(held[member])
        found, start = [], 0
        while start < len(item):
            # whole items, and at least one: it shares no more than the other block has rows
            end = np.searchsorted(shared, (shared[start - 1] if start else 0) + listed, "right")
            end = np.searchsorted(item, item[end]) if end < len(item) else end
            end = max(end, np.searchsorted(item, item[start], "right"))
            n = held[member[start:end]]
            b = others[np.arange(n.sum()) + np.repeat(first[member[start:end]] - np.cumsum(n) + n, n)]
            pairs = np.sort(np.repeat(item[start:end], n) * len(names) + b)
            start = end
            ends = np.flatnonzero(np.diff(pairs, append=-1))
            common = np.diff(ends, prepend=-1)
            a, b = np.divmod(pairs[ends], len(names))
            a, b, common = (x[a != b] for x in (a, b, common))
            common = common + np.bitwise_count(mask[a] & mask[b])
            overlap = common / (size[a] + size[b] - common)
            near = _first_per_item(a, b, common, overlap, k)
            found.append((names[a[near]], names[b[near]], common[near], overlap[near]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [names[:0], names[:0], [], []]
        types = (table["item"].type, table["item"].type, pa.int64(), pa.float64())
        return pa.table([pa.array(x, t) for x, t in zip(columns, types)], ["item", "other", "n_common", "overlap"])

    return run


def _closest_by_others(pairs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The closest others of every item, of those that share a member in ``pairs`` with it.

    Every two blocks of items meet in a task, which counts the shared members there and
    passes on no more than ``k`` others an item.
    """
    blocks = max(BLOCKS, -(-pairs.count() // BLOCK_ROWS))
    own = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = pairs.join(items, "item").withColumn("block", own).withColumn("to", each)
    columns = ["item", "member", "size", "mask"]
    both = (dealt.select(F.col("block").alias("i"), F.col("to").alias("j"), F.lit(True).alias("own"), *columns)
            .union(dealt.select("to", "block", F.lit(False), *columns)))
    name = pairs.schema["item"].dataType.simpleString()
    return both.groupBy("i", "j").applyInArrow(
        _closest_in_blocks(k, LISTED), f"item {name}, other {name}, n_common long, overlap double")


def _closest_by_busiest(items: DataFrame, bits: int, k: int) -> DataFrame:
    """The closest others of every item, if only the busiest members counted as shared.

    Of all items that share the same number of these members with an item, those with the
    fewest members in all come closest. So the ``k`` smallest of each such class will do,
    and one more, as an item is no neighbour of its own.
    """
    masks = F.sequence(F.lit(1), F.lit((1 << bits) - 1))
    smallest = Window.partitionBy("mask").orderBy("size", "item")
    small = items.where("mask > 0").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("of"))).cast("long")
    in_class = Window.partitionBy("of", "shared").orderBy("size", "item")
    near = (small.select("item", "size", "mask", F.explode(masks).alias("of")).withColumn("shared", shared)
            .where("shared > 0").withColumn("place", F.row_number().over(in_class)).where(F.col("place") <= k + 1)
            .groupBy(F.col("of").alias("mask")).agg(F.collect_list(F.struct("item", "size", "shared")).alias("near")))
    closest = F.array_sort(F.transform(
        F.filter("near", lambda x: x["item"] != F.col("item")),
        lambda x: F.struct((-x["shared"] / (F.col("size") + x["size"] - x["shared"])).alias("overlap"),
                           (-x["shared"]).alias("n_common"), x["item"].alias("other"))))
    return (items.join(F.broadcast(near), "mask").select("item", F.explode(F.slice(closest, 1, k)).alias("x"))
            .select("item", "x.other", (-F.col("x.n_common")).alias("n_common"), (-F.col("x.overlap")).alias("overlap")))


def closest_items(pairs: DataFrame, item: str, member: str, k: int = 10, part: int = PART) -> DataFrame:
    """For every item, the ``k`` others whose members overlap most with its own.

    ``pairs`` holds each item and member at most once, in two columns without nulls, and is
    read several times, so store it first when it is costly to compute. Returns ``item``,
    ``rank``, ``other``, ``n_common`` (members of both) and ``overlap`` (that, divided by the
    members of either). Equal overlaps go by more common members, then by the lesser item.

    Shared members are counted within tasks that compare two blocks of items, so what is
    shuffled grows with ``pairs`` and not with the pairs of items that share a member. The
    few members with the most items, more than ``part``, would still make tasks list nearly
    all pairs there are. They are kept as bits beside each item and added to the counts.
    """
    pairs = pairs.select(F.col(item).alias("item"), F.col(member).alias("member"))
    busiest = [row["member"] for row in pairs.groupBy("member").count().where(F.col("count") > part)
               .orderBy(F.col("count").desc(), "member").limit(MASKED).collect()]
    bit = F.lit(0)
    for i, name in enumerate(busiest):
        bit = F.when(F.col("member") == name, 1 << i).otherwise(bit)
    items = pairs.groupBy("item").agg(F.count("*").alias("size"), F.bit_or(bit).alias("mask"))
    near = _closest_by_others(pairs.where(~F.col("member").isin(busiest)) if busiest else pairs, items, k)
    if busiest:
        # where an item is found both ways, only the first counted all members they share
        near = near.union(_closest_by_busiest(items, len(busiest), k)).repartition("item") \
            .groupBy("item", "other").agg(F.max("n_common").alias("n_common"), F.max("overlap").alias("overlap"))
    order = Window.partitionBy("item").orderBy(F.col("overlap").desc(), F.col("n_common").desc(), "other")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", "other", "n_common", "overlap"))
