"""Replaying a stored feed as a stream, in arrival order.

Backfills and rehearsals of the streaming jobs need a recorded feed to arrive
the way a live one would: slice by slice, oldest first. ``stage_in_slices``
appends the rows of a stored feed to one folder, one arrival-time slice after
another, so the file stream source (which orders files by modification time)
hands them out in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_bounds(df: DataFrame, time_col: str, slice_seconds: int) -> list[int]:
    """Distinct slice numbers present in ``df``, ascending (a small list)."""
    rows = (df.select(F.floor(F.unix_micros(F.col(time_col)) / (slice_seconds * 1_000_000))
                      .alias("s"))
            .distinct().orderBy("s").collect())
    return [r["s"] for r in rows if r["s"] is not None]


def stage_in_slices(df: DataFrame, time_col: str, slice_seconds: int, folder: str,
                    slices: list[int] | None = None) -> list[int]:
    """Append ``df`` to ``folder`` slice by slice, oldest arrival-time slice first.

    Every slice is written by as many tasks as its input splits hold rows, so a
    slice of any size is spread over the cluster rather than funnelled into one
    file; reading ``folder`` as a stream with a file limit per trigger replays
    the slices in order. Returns the slice numbers written.
    Each write scans only its own slice: the time filter is pushed into the
    Parquet reader, whose row-group statistics skip the rest of an
    arrival-ordered table.
    """
    if slices is None:
        slices = slice_bounds(df, time_col, slice_seconds)
    micros = slice_seconds * 1_000_000
    for s in slices:
        lo = F.timestamp_micros(F.lit(s * micros))
        hi = F.timestamp_micros(F.lit((s + 1) * micros))
        part = df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))
        part.write.mode("append").parquet(folder)
    return slices
