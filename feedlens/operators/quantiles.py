"""Quantiles: exact ones without sorting, and estimates from stored summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A histogram has at most 2 to the power of this many bins for each group.
BITS = 12

#: Precision of stored summaries: distinct counts within about 0.8 %, ranks within about 1 %.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 400


def exact_quantiles(counts: DataFrame, group: str, value: str, n: str, percents: Sequence[int],
                    bits: int = BITS) -> DataFrame:
    """For each group, the least whole number with at least each percentage of rows no larger.

    ``counts`` tells how often (``n``) each ``value`` occurs in each ``group``. It may repeat
    values and is read once for each round. Returns ``group`` and a column ``p<percent>``
    each; null values don't count.

    Each round counts rows by the leading bits of their values and finds the bin that the
    wanted row lies in; the next one looks at more bits, but only inside that bin. So the most
    that is ever put in order is one group's bins, however many values or ties there are.
    """
    counts = counts.where(F.col(value).isNotNull()).select(
        F.col(group).alias("g"), F.col(value).cast("bigint").alias("v"), F.col(n).alias("n"))
    least, most = counts.agg(F.min("v"), F.max("v")).first()
    shift = 0
    while least is not None and (most >> shift) - (least >> shift) >= 1 << bits:
        shift += bits
    shift = min(shift, 63)
    wanted = counts.groupBy("g").agg(F.sum("n").alias("rows")).select(
        F.col("g").alias("of"), F.explode(F.array(*[F.struct(
            F.lit(p).alias("percent"), F.greatest(F.lit(1), F.ceil(F.col("rows") * p / F.lit(100).cast("decimal(3,0)")))
            .cast("bigint").alias("place")) for p in percents])).alias("w")).select("of", "w.*", F.lit(0).alias("bin"))
    above = None
    while True:
        inside = F.lit(True) if above is None else F.shiftright("v", above) == F.col("bin")
        bins = (counts.join(wanted, F.col("g").eqNullSafe(F.col("of")) & inside)
                .groupBy("g", "percent", "place", F.shiftright("v", shift).alias("bin")).agg(F.sum("n").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("g", "percent").orderBy("bin"))
        wanted = (bins.withColumn("upto", upto).where("upto >= place AND upto - n < place")
                  .select(F.col("g").alias("of"), "percent", (F.col("place") - F.col("upto") + F.col("n")).alias("place"), "bin"))
        if shift == 0:
            break
        above, shift = shift, max(0, shift - bits)
    return wanted.groupBy(F.col("of").alias(group)).agg(
        *[F.max(F.when(F.col("percent") == p, F.col("bin"))).alias(f"p{p}") for p in percents])


def add_day_summaries(records: DataFrame, time: str, who: str, size: str, store: str, batch_id: int = 0) -> None:
    """Add records to the stored summaries of the days they belong to, by their own ``time``.

    Each batch adds one small row per day to ``store``, with its rows, a sketch of distinct
    ``who`` and one of ``size``. Late records thus reach the day they are from without reading
    it again. A repeated batch replaces what it had stored.
    """
    (records.where(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day"))
     .agg(F.count("*").alias("n"), F.hll_sketch_agg(who, DISTINCT_LOG_SIZE).alias("who"),
          F.kll_sketch_agg_bigint(size, QUANTILE_SIZE).alias("sizes"))
     .write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}"))


def period_summaries(spark: SparkSession, store: str, first: dt.date | None = None, last: dt.date | None = None,
                     lengths: Sequence[int] = (1, 7, 28), percents: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """Rows, distinct addresses and quantiles of the periods that end on each day, from the summaries alone.

    Returns ``day``, ``days`` (the period's length), ``n``, ``distinct`` and a column
    ``p<percent>`` each, for every day from ``first`` to ``last`` with records of its own.
    """
    parts = spark.read.parquet(store)
    wanted = reduce(lambda a, b: a & b, [F.col("day") >= F.lit(first)] * (first is not None)
                    + [F.col("day") <= F.lit(last)] * (last is not None), F.lit(True))
    if first is not None:
        parts = parts.where(F.col("day") > F.date_sub(F.lit(first), max(lengths)))
    ends = parts.where(wanted).select("day").distinct()
    counted = parts.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    merged = (counted.select(F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("day"),
                             "days", "n", "who", "sizes")
              .join(ends, "day", "left_semi").groupBy("day", "days")
              .agg(F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("who")).alias("distinct"),
                   F.kll_merge_agg_bigint("sizes").alias("sizes")))
    return merged.select("day", "days", "n", "distinct", *[
        F.kll_sketch_get_quantile_bigint("sizes", F.lit(p / 100)).alias(f"p{p}") for p in percents])
