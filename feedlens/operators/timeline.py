"""Joins by time: the newest earlier record, and the intervals a moment falls into.

Time is cut into slices. What a slice needs from earlier ones is one small row each, so no
task ever puts a whole timeline in order, however much of it one feed or one client sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices whose carried values are put in order by one task.
GROUP = 4_096


def slice_of(time: Column, seconds: int) -> Column:
    """The number of the slice of so many seconds that a time lies in."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def carried(slices: DataFrame, value: str) -> DataFrame:
    """For each slice, the newest non-null ``value`` of any earlier one, as ``before``.

    ``slices`` has one row per ``slice``. Values are carried along within groups of slices,
    then from group to group.
    """
    grouped = slices.withColumn("grp", F.floor(F.col("slice") / GROUP))
    earlier = lambda window: F.last(value, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    within = grouped.withColumn("within", earlier(Window.partitionBy("grp").orderBy("slice")))
    groups = grouped.groupBy("grp").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("slice"))).alias(value))
    groups = groups.select("grp", earlier(Window.orderBy("grp")).alias("from_groups"))
    return within.join(groups, "grp").select("slice", F.coalesce("within", "from_groups").alias("before"))


def asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str, values: list[str],
              seconds: int = 60) -> DataFrame:
    """Every row of ``left`` with the newest row of ``right`` that is not after it, however old.

    Adds a struct ``matched`` of the right row's ``right_time`` and ``values``, null where
    nothing came before. Of several right rows at one instant the least ``values`` count, in
    their order; repeated rows change nothing. Rows without a time match nothing.

    Both sides are first folded to their distinct instants, of which a slice of ``seconds`` has
    a limited number even if most rows arrive in it; the answers are then joined to all rows.
    """
    found = F.struct(F.col(right_time), *[F.col(v) for v in values])
    instants = (left.select(F.col(left_time).alias("t"), F.lit(None).alias("found"))
                .union(right.select(F.col(right_time).alias("t"), found.alias("found"))).where("t IS NOT NULL")
                .groupBy("t").agg(F.min("found").alias("found")).withColumn("slice", slice_of(F.col("t"), seconds)))
    slices = instants.groupBy("slice").agg(F.max("found").alias("newest"))
    here = F.last("found", ignorenulls=True).over(Window.partitionBy("slice").orderBy("t"))
    answers = (instants.withColumn("here", here).join(carried(slices, "newest"), "slice")
               .select("t", F.coalesce("here", "before").alias("matched")))
    return left.join(answers, F.col(left_time) == F.col("t"), "left").drop("t")


def interval_join(points: DataFrame, intervals: DataFrame, time: str, start: str, end: str,
                  seconds: int = 3_600) -> DataFrame:
    """Every point with each interval that it lies in, ends excluded.

    An interval is entered under every slice of time it touches and a point looks only under
    its own, so each match appears once. Columns of the two sides need different names.
    """
    slices = F.sequence(slice_of(F.col(start), seconds), slice_of(F.col(end), seconds))
    entered = intervals.where(F.col(start) < F.col(end)).withColumn("slice", F.explode(slices))
    return (points.withColumn("slice", slice_of(F.col(time), seconds)).join(entered, "slice")
            .where((F.col(start) < F.col(time)) & (F.col(time) < F.col(end))).drop("slice"))
