"""Jobs that hold the access logs against the event feeds, to explain failures and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.timeline import asof_join, interval_join
from feedlens.plans.access import REQUESTS_CTE, valid_requests
from feedlens.plans.events import event_feed_silences, valid_events
from feedlens.sources.sinks import stored

REQUEST = ["feed", "arrived_at", "ip", "path", "status"]


def access_failures_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each request the servers failed (status 5xx) with the event that had arrived last.

    Shows what users were doing when errors struck. The event's time, text and feed are null
    where none had arrived yet.
    """
    # each side is needed twice and costly to decode, so both are stored
    failed = stored(valid_requests(spark, folder).where("status BETWEEN 500 AND 599").select(*REQUEST), "failures")
    events = stored(valid_events(spark, folder).selectExpr("arrived_at AS at", "event", "feed").distinct(), "events")
    return asof_join(failed, events, "arrived_at", "at", ["event", "feed"]).select(
        *REQUEST, F.col("matched.at").alias("last_event_at"), F.col("matched.event").alias("last_event"),
        F.col("matched.feed").alias("last_event_feed"))


def access_in_feed_silences(spark: SparkSession, folder: str, gap_seconds: int = 300) -> DataFrame:
    """The requests served while an event feed was silent, to recover the events lost with them."""
    silences = event_feed_silences(spark, folder, gap_seconds).select(
        F.col("feed").alias("silent_feed"), F.col("silent_from").alias("silence_start"),
        F.col("silent_until").alias("silence_end"))
    return interval_join(valid_requests(spark, folder).select(*REQUEST), silences, "arrived_at", "silence_start",
                         "silence_end").select(*REQUEST, "silent_feed", "silence_start", "silence_end")


LAST_EVENT_SQL = REQUESTS_CTE + """,
events AS (
  SELECT timezone('UTC', arrived_at) AS sent, string_split(value, ';')[2] AS event, feed FROM event_lines
  WHERE len(string_split(value, ';')) >= 2
    AND regexp_full_match(string_split(value, ';')[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND try_strptime(string_split(value, ';')[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
),
newest AS (
  SELECT sent, event, feed FROM events
  QUALIFY row_number() OVER (PARTITION BY sent ORDER BY event, feed) = 1
)
SELECT r.feed, arrived_at, ip, path, status, sent AS last_event_at, event AS last_event, n.feed AS last_event_feed
FROM (SELECT * FROM requests WHERE status BETWEEN 500 AND 599) r ASOF LEFT JOIN newest n ON r.arrived_at >= n.sent"""

IN_SILENCES_SQL = REQUESTS_CTE + """,
arrivals AS (SELECT DISTINCT feed, timezone('UTC', arrived_at) AS t FROM event_lines),
silences AS (
  SELECT feed AS silent_feed, lag(t) OVER (PARTITION BY feed ORDER BY t) AS silence_start, t AS silence_end FROM arrivals
  QUALIFY silence_end - silence_start > INTERVAL 5 MINUTE
)
SELECT feed, arrived_at, ip, path, status, silent_feed, silence_start, silence_end
FROM requests JOIN silences ON silence_start < arrived_at AND arrived_at < silence_end"""
