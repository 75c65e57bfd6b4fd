"""Relational building blocks: projections, filters, joins, aggregates, top-k, sets.

Most are one DataFrame call; they exist so jobs can say what they do, and so
every tie-break is explicit (results never depend on partitioning).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# --- sources of literal rows -------------------------------------------------

def rows_table(spark: SparkSession, rows: Iterable, schema, partitions: int | None = None
               ) -> DataFrame:
    """A table from in-memory rows with an explicit schema (for small lookups)."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def integer_range(spark: SparkSession, start: int, end: int, name: str = "n") -> DataFrame:
    """Integers ``start`` .. ``end - 1``, generated by the executors."""
    return spark.range(start, end).withColumnRenamed("id", name)


# --- projections and predicates ---------------------------------------------

def key_by(df: DataFrame, column: str, record_cols: list[str]) -> DataFrame:
    """``(key, record)``: the chosen field as text beside the whole record."""
    return df.select(F.col(column).cast("string").alias("key"),
                     F.struct(*[F.col(c) for c in record_cols]).alias("record"))


def longer_than(col: Column, n: int = 3) -> Column:
    return F.length(col) > n


def is_multiple(col: Column, k: int) -> Column:
    """Divisibility with a non-negative remainder (``pmod``), also for negatives."""
    return F.pmod(col, F.lit(k)) == 0


def non_empty(col: Column) -> Column:
    return col != ""


def square(col: Column) -> Column:
    """``col * col`` in the column's own integer type (null when it would overflow)."""
    return F.try_multiply(col, col)


# --- joins ----------------------------------------------------------------------

def join_on(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on one key; duplicate keys multiply. ``how`` is inner, left, right,
    full, left_semi or left_anti. The planner picks broadcast or sort-merge from
    the measured size of each side."""
    return left.join(right, key, how)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000,
                       max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows whose
    JSON-encoded size adds up to at most ``max_bytes``.

    The check reads at most ``max_rows + 1`` rows in one aggregate, so it stays
    cheap however big the table is; a larger or wider table is left to a
    shuffle join.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    probe = (df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first())
    small = probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def keys_only_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``left`` that ``right`` lacks (an anti join)."""
    return left.select(key).join(right.select(key), key, "left_anti").distinct()


def compact_sides(*cols: Column) -> Column:
    """The non-null sides of a joined record, as an array."""
    return F.array_compact(F.array(*cols))


# --- aggregates -----------------------------------------------------------------

def filtered_stats(df: DataFrame, value_col: str, filters: Mapping[str, Column],
                   count_name: str = "n", min_name: str = "min", max_name: str = "max"
                   ) -> DataFrame:
    """Count, min and max of ``value_col`` under each named filter, in one scan.

    One global aggregate with conditional terms, then one row per filter.
    """
    v = F.col(value_col)
    aggs = []
    for i, cond in enumerate(filters.values()):
        aggs += [F.count_if(cond).alias(f"c{i}"), F.min(F.when(cond, v)).alias(f"lo{i}"),
                 F.max(F.when(cond, v)).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("filter"), F.col(f"c{i}").alias(count_name),
                              F.col(f"lo{i}").alias(min_name), F.col(f"hi{i}").alias(max_name))
                     for i, name in enumerate(filters)])
    return one.select(F.inline(rows))


def ordered_concat(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                   sep: str = ",") -> DataFrame:
    """Fold ``value_col`` into one ``sep``-joined string per group, in ``order_col`` order.

    For bounded groups: each group's values end in one row.
    """
    return (df.groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list(F.struct(order_col, value_col))).alias("_v"))
            .select(*group_cols, F.array_join(F.col(f"_v.{value_col}"), sep).alias(value_col)))


# --- ordering, limits, top-k ----------------------------------------------------

def global_top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` with their ``rank`` (1-based).

    A top-k sort: each task keeps its best ``k`` rows, so only ``k`` rows per task
    reach the final step, whatever the input size.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``; the rank filter becomes a
    per-partition group limit below the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# --- set operations ---------------------------------------------------------------

def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both, each once."""
    return a.intersect(b)
