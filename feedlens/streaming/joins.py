"""Joins of streams: with a static table, and of several feeds within intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.decode import request_struct
from feedlens.streaming import counts, runner


def _windowed(requests: DataFrame, n: int, key: str, time_col: str, interval: str,
              delay: str) -> DataFrame:
    return (requests.withWatermark(time_col, delay)
            .select(F.window(time_col, interval).alias(f"w{n}"), F.col(key).alias(f"k{n}"),
                    request_struct().alias(f"f{n}")))


def interval_left_join(feed1: DataFrame, feed2: DataFrame, feed3: DataFrame,
                       key: str = "path", interval: str = "1 second",
                       time_col: str = "arrived_at", delay: str = "10 seconds") -> DataFrame:
    """Within each tumbling interval, every feed-1 request with every feed-2 request
    of the same key (or one null) and every feed-3 request (or one null).

    Each feed is watermarked on ``time_col``; joining on the interval lets the
    engine drop a whole interval's buffered requests once the watermark passes
    it, so state stays bounded on an endless feed. Unmatched feed-1 requests are
    emitted when their interval closes. A request that comes more than ``delay`` after
    newer ones may be too late for its interval. Works on static tables as well.
    """
    a = _windowed(feed1, 1, key, time_col, interval, delay)
    b = _windowed(feed2, 2, key, time_col, interval, delay)
    c = _windowed(feed3, 3, key, time_col, interval, delay)
    ab = a.join(b, (F.col("w1") == F.col("w2")) & (F.col("k1") == F.col("k2")), "left_outer")
    abc = ab.join(c, (F.col("w1") == F.col("w3")) & (F.col("k1") == F.col("k3")), "left_outer")
    return abc.select(F.col("w1.start").alias("window_start"), F.col("k1").alias(key),
                      "f1", "f2", "f3")


def interval_join_job(feed1: DataFrame, feed2: DataFrame, feed3: DataFrame, out: str,
                      checkpoint: str, key: str = "path", interval: str = "1 second",
                      trigger: str = runner.AVAILABLE_NOW, delay: str = "10 seconds"):
    """Append the joined rows of closed intervals to the Parquet table ``out``."""
    joined = interval_left_join(feed1, feed2, feed3, key, interval, delay=delay)
    return counts.append_rows(joined, out, checkpoint, trigger)
