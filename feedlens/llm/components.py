"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.store import stored


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """A few of the links of a symmetric boolean matrix that join all it connects.

    Returns pairs of places as a 2-row array.
    """
    linked = linked | np.eye(len(linked), dtype=bool)
    label, ends = np.arange(len(linked)), [np.zeros((2, 0), dtype=np.int64)]
    while True:
        # every node takes the least label next to it, and keeps the link that brought it
        near = np.where(linked, label[None, :], len(label))
        best = near.argmin(axis=1) if len(label) else label
        lower = np.flatnonzero(label[best] < label)
        if not len(lower):
            return np.concatenate(ends, axis=1)
        ends.append(np.stack([lower, best[lower]]))
        label = label[best]


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node of an undirected link table.

    Returns ``node`` and ``root``, the least node of its component, one row per
    node that has a link to another node. Alternates the large-star and small-star
    steps of Kiveris et al.: each node's neighbours are hung on its least one until
    every component is a star, which takes a number of rounds logarithmic in its
    size. A node with very many links is only ever reduced to a minimum or split by
    a join. Links with a null end and links of a node to itself are ignored; no
    links give no rows.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"),
                     F.col(left).isNotNull().alias("a"), F.col(right).isNotNull().alias("b"))
        .where("a AND b AND u <> v").select("u", "v").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        large = stored(large, "links")
        least = _least_neighbour(large)
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.*").where("u <> v").distinct())
        edges = stored(small, "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = seen
