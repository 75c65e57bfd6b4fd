"""Search for steps taken in a given order within a time limit.

What a stretch of time means for the search is put into a small summary: how far one gets in
it from each step on, and the latest start of a run that it ends. Two neighbouring summaries
join into one. So the records of one key are summed up slice by slice on many tasks, and only
summaries are brought together, whatever share of all records the key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of the first slices, and how many of them make up a block.
SLICE_SECONDS = 60
SLICES = 1_440

TIME = "bigint"


def _latest_starts(starts: Column, done: Column, last: Column, n: int) -> Column:
    """Latest start of a run of the first 1 .. n steps, given those before and a later summary."""
    def run(k: int) -> Column:
        longer = [F.when(F.size(F.get(done, F.lit(i + 1))) >= k - i, F.get(starts, F.lit(i))) for i in range(k)]
        return F.array_max(F.array(F.get(last, F.lit(k)), F.get(starts, F.lit(k)), *longer))

    return F.array(*[run(k) for k in range(n)])


def _joined(parts: Column, n: int) -> Column:
    """The summary of consecutive summaries, given in the order of time.

    ``done[i]`` has the earliest times at which steps i + 1, i + 2 ... were taken one after
    the other; ``last[i]`` is the latest start of a run of the first i + 1 steps.
    """
    def join(a: Column, b: Column) -> Column:
        done = F.transform(a["done"], lambda d, i: F.concat(
            d, F.coalesce(F.get(b["done"], i + F.size(d)), F.array().cast(f"array<{TIME}>"))))
        return F.struct(done.alias("done"), _latest_starts(a["last"], b["done"], b["last"], n).alias("last"))

    # starts from the first summary: most slices hold a single record and need no joining
    return F.aggregate(F.slice(parts, 2, F.size(parts)), F.struct(parts[0]["done"].alias("done"), parts[0]["last"].alias("last")), join)


def _reached(blocks: Column, n: int, limit: int) -> Column:
    """The earliest time at which a run of the first 1 .. n steps within the limit was complete."""
    def go_on(state: Column, b: Column) -> Column:
        def earliest(k: int) -> Column:
            times = [F.get(F.get(b["done"], F.lit(i + 1)), F.lit(k - i - 1)) for i in range(k)]
            in_time = [F.when(t - F.get(state["starts"], F.lit(i)) <= limit, t) for i, t in enumerate(times)]
            return F.array_min(F.array(F.get(state["reached"], F.lit(k)), F.get(F.get(b["done"], F.lit(0)), F.lit(k)), *in_time))

        return F.struct(_latest_starts(state["starts"], b["done"], b["last"], n).alias("starts"),
                        F.array(*[earliest(k) for k in range(n)]).alias("reached"))

    never = F.array(*[F.lit(None).cast(TIME)] * n)
    return F.aggregate(blocks, F.struct(never.alias("starts"), never.alias("reached")), go_on, lambda s: s["reached"])


def ordered_steps(records: DataFrame, key: str, time: str, value: str, steps: list[str], limit_seconds: float,
                  slice_seconds: float = SLICE_SECONDS) -> DataFrame:
    """How many of ``steps`` each key took in their order, and when it had first taken so many.

    Step k is reached with records of the first k values, each strictly later than the one
    before and the last at most the limit after the first; other records in between don't
    matter. Returns ``key``, ``steps_reached`` and ``reached_at`` for every key that has the
    first value. A value may stand for several steps. Repeated rows change nothing; rows
    without a time are ignored.
    """
    n, limit = len(steps), round(limit_seconds * 1_000_000)
    width = max(1, min(round(slice_seconds * 1_000_000), limit))
    # runs inside a block are never checked, so a block is no longer than the limit
    per_block = max(1, min(SLICES, limit // width))
    taken = F.array_compact(F.array(*[F.when(F.col(value) == step, i) for i, step in enumerate(steps)]))
    t = F.unix_micros(time)
    instants = (records.where(F.col(value).isin(steps) & F.col(time).isNotNull())
                .groupBy(F.col(key).alias("key"), t.alias("t")).agg(F.array_distinct(F.flatten(F.collect_set(taken))).alias("taken")))
    single = F.struct(
        F.col("t").alias("at"),
        F.array(*[F.when(F.array_contains("taken", i), F.array("t")).otherwise(F.array().cast(f"array<{TIME}>"))
                  for i in range(n)]).alias("done"),
        F.array(F.when(F.array_contains("taken", 0), F.col("t")), *[F.lit(None).cast(TIME)] * (n - 1)).alias("last"))

    def folded(parts: DataFrame, by: Column) -> DataFrame:
        return (parts.groupBy("key", by.alias("at")).agg(F.sort_array(F.collect_list("part")).alias("parts"))
                .select("key", _joined(F.col("parts"), n).alias("s"), "at")
                .select("key", F.struct("at", "s.done", "s.last").alias("part")))

    slices = folded(instants.select("key", single.alias("part")), F.floor(F.col("part.at") / F.lit(width)))
    blocks = folded(slices, F.floor(F.col("part.at") / F.lit(per_block)))
    reached = (blocks.groupBy("key").agg(F.sort_array(F.collect_list("part")).alias("parts"))
               .select("key", F.array_compact(_reached(F.col("parts"), n, limit)).alias("reached")))
    return reached.where(F.size("reached") > 0).select(
        F.col("key").alias(key), F.size("reached").alias("steps_reached"),
        F.timestamp_micros(F.element_at("reached", -1)).alias("reached_at"))
