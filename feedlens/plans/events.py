"""Batch jobs over the event feeds: decoding, encoding, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.session import new_run_dir, spread
from feedlens.sources.sinks import export_lines, write_decoded
from feedlens.sources.tables import read_table


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_events(spread(read_table(spark, folder, "event_lines")))[0]


def event_decode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed events and a rejects table of lines that do not parse, stored in one pass
    below ``out`` (partition ``valid=false`` holds the rejects)."""
    parsed = decode.parse_events(spread(read_table(spark, folder, "event_lines")))
    out = out or new_run_dir(spark, "event_decode") + "/decoded"
    good, _ = write_decoded(parsed, ["feed", "arrived_at", "event_time", "event"],
                            ["feed", "arrived_at", "value"], out)
    return good


def event_time_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per type per UTC hour of event time; late lines land in their own hour."""
    return (valid_events(spark, folder)
            .groupBy(F.date_trunc("hour", "event_time").alias("window_start"), "event")
            .agg(F.count(F.lit(1)).alias("n")))


def event_encode_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed events written back out as wire lines in text files, one folder per feed."""
    out = out or new_run_dir(spark, "event_encode_lines") + "/lines"
    lines = valid_events(spark, folder).select(
        decode.encode_event(F.col("event_time"), F.col("event")).alias("value"), "feed")
    return export_lines(lines, out, ["feed"]).select("feed", F.col("value").alias("line"))


EVENTS_CTE = """
WITH parsed AS (
  SELECT feed, timezone('UTC', arrived_at) AS arrived_at, value, string_split(value, ';') AS parts
  FROM event_lines
),
valid AS (
  SELECT feed, arrived_at,
         CAST(strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP)
           AS event_time,
         parts[2] AS event
  FROM parsed
  WHERE len(parts) >= 2
    AND regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND try_strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
)"""

EVENT_DECODE_SQL = EVENTS_CTE + """
SELECT feed, arrived_at, event_time, event FROM valid"""

EVENT_HOURLY_SQL = EVENTS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start, event, COUNT(*) AS n
FROM valid GROUP BY ALL"""

EVENT_ENCODE_SQL = EVENTS_CTE + """
SELECT feed, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') || ';' || event AS line FROM valid"""


def event_arrival_lag(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """How late event lines arrive, per feed: the basis for choosing watermark delays.

    Lag is arrival time minus event time, in seconds. Quantiles are approximate
    (rank error 1/accuracy); counts and the maximum are exact.
    """
    lag = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (valid_events(spark, folder).groupBy("feed")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(lag).alias("max_lag_s"),
                 F.count_if(lag > 3600).alias("over_1h"), F.count_if(lag < 0).alias("ahead"))
            .select("feed", "n", F.col("q")[0].alias("p50_lag_s"),
                    F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s"),
                    "max_lag_s", "over_1h", "ahead"))


def event_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected event lines per feed and reason (``fields``, ``time``, ``calendar``),
    with a sample line."""
    parsed = decode.parse_events(spread(read_table(spark, folder, "event_lines")))
    return (parsed.where(~F.col("valid"))
            .groupBy("feed", decode.event_reject_reason(F.col("value")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("example")))


EVENT_REJECTS_BY_REASON_SQL = """
WITH parsed AS (SELECT feed, value, string_split(value, ';') AS parts FROM event_lines),
flagged AS (
  SELECT feed, value,
         CASE WHEN len(parts) < 2 THEN 'fields'
              WHEN NOT regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
                THEN 'time'
              WHEN try_strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NULL
                THEN 'calendar'
         END AS reason
  FROM parsed
)
SELECT feed, reason, COUNT(*) AS n, MIN(value) AS example
FROM flagged WHERE reason IS NOT NULL GROUP BY ALL"""


def event_late_lines(spark: SparkSession, folder: str, delay_seconds: int = 10,
                     chunk_seconds: int = 60) -> DataFrame:
    """Per feed and UTC day of arrival: lines whose event time is more than
    ``delay_seconds`` behind the newest event time of any line that arrived
    earlier on the same feed, i.e. the lines an event-time watermark with that
    delay treats as late.

    The newest earlier event time is a running maximum in arrival order. It is
    assembled without ordering a whole feed in one task: the maximum of each
    ``chunk_seconds`` slice of arrival time, a prefix maximum over those slice
    maxima (a small table), and a running maximum inside each slice only.
    """
    ev = valid_events(spark, folder).select(
        "feed", F.unix_micros("arrived_at").alias("t"), F.unix_micros("event_time").alias("e"),
        F.to_date("arrived_at").alias("day"))
    chunk = F.floor(F.col("t") / (chunk_seconds * 1_000_000)).alias("chunk")
    ev = ev.select("*", chunk)
    slices = ev.groupBy("feed", "chunk").agg(F.max("e").alias("slice_max"))
    before_slice = slices.select(
        "feed", "chunk",
        F.max("slice_max").over(Window.partitionBy("feed").orderBy("chunk")
                                .rowsBetween(Window.unboundedPreceding, -1)).alias("prior"))
    within = F.max("e").over(Window.partitionBy("feed", "chunk").orderBy("t")
                             .rangeBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("prior"), F.col("within"))
    behind = (newest - F.col("e")) / 1e6
    late = behind > delay_seconds
    return (ev.withColumn("within", within).join(before_slice, ["feed", "chunk"])
            .groupBy("feed", "day")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
                 F.max(F.when(late, behind)).alias("max_behind_s")))


LATE_LINES_SQL = EVENTS_CTE + """,
ordered AS (
  SELECT feed, CAST(arrived_at AS DATE) AS day, epoch_us(event_time) AS e,
         max(epoch_us(event_time)) OVER (PARTITION BY feed ORDER BY epoch_us(arrived_at)
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM valid
)
SELECT feed, day, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE (newest - e) / 1e6 > 10) AS late,
       MAX(CASE WHEN (newest - e) / 1e6 > 10 THEN (newest - e) / 1e6 END) AS max_behind_s
FROM ordered GROUP BY feed, day"""


def event_feed_silences(spark: SparkSession, folder: str, gap_seconds: int = 300,
                        slices_per_group: int = 1024) -> DataFrame:
    """Per feed, every stretch longer than ``gap_seconds`` in which no line arrived.

    ``silent_from`` is the last arrival before the stretch and ``silent_until``
    the next one; every line counts, parsed or not, since the question is
    whether the producer is sending at all. Only gaps closed by a later
    arrival are listed; a feed's time since its last line is not a row.

    Arrival times are cut into slices exactly ``gap_seconds`` wide. Two
    consecutive lines inside one slice are less than ``gap_seconds`` apart,
    so every such gap runs from the last line of a slice to the first line of
    the next slice holding lines. Only each slice's first and last arrival
    (a partial aggregate, no ordering of lines) are needed. The previous
    slice's last arrival is a lag within groups of ``slices_per_group``
    slices; the first slice of a group takes the last arrival of the
    previous group holding lines, a lag over one row per group. No task
    orders more than one group or one feed's group table.
    """
    width = gap_seconds * 1_000_000
    lines = (read_table(spark, folder, "event_lines")
             .where(F.col("arrived_at").isNotNull())
             .select("feed", F.unix_micros("arrived_at").alias("t")))
    slices = (lines.groupBy("feed", F.floor(F.col("t") / width).alias("slice"))
              .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
              .withColumn("grp", F.floor(F.col("slice") / slices_per_group)))
    within = F.lag("last_t").over(Window.partitionBy("feed", "grp").orderBy("slice"))
    groups = slices.groupBy("feed", "grp").agg(F.max("last_t").alias("grp_last"))
    before_group = groups.select(
        F.col("feed").alias("g_feed"), F.col("grp").alias("g_grp"),
        F.lag("grp_last").over(Window.partitionBy("feed").orderBy("grp")).alias("prior"))
    same_group = F.col("feed").eqNullSafe(F.col("g_feed")) & (F.col("grp") == F.col("g_grp"))
    gaps = (slices.withColumn("within", within)
            .join(before_group, same_group)
            .select("feed", F.coalesce("within", "prior").alias("from_t"),
                    F.col("first_t").alias("until_t"))
            .where(F.col("until_t") - F.col("from_t") > width))
    return gaps.select(
        "feed", F.timestamp_micros("from_t").alias("silent_from"),
        F.timestamp_micros("until_t").alias("silent_until"),
        ((F.col("until_t") - F.col("from_t")) / 1e6).alias("gap_seconds"))


FEED_SILENCES_SQL = """
WITH t AS (
  SELECT DISTINCT feed, epoch_us(arrived_at) AS t FROM event_lines WHERE arrived_at IS NOT NULL
),
g AS (SELECT feed, lag(t) OVER (PARTITION BY feed ORDER BY t) AS from_t, t AS until_t FROM t)
SELECT feed, make_timestamp(from_t) AS silent_from, make_timestamp(until_t) AS silent_until,
       (until_t - from_t) / 1e6 AS gap_seconds
FROM g WHERE until_t - from_t > 300000000"""
