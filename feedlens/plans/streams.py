"""Streaming jobs over the stored feeds.

Each job has a reusable entry point that takes its sources (any streaming
DataFrames: sockets, Kafka, files), a trigger interval and its folders. The
named jobs below wire those entry points to the stored tables read as file
streams, drain them (``available_now``) and return the final result read back
from what the job stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.plans.access import REQUESTS_CTE, tally_term
from feedlens.plans.envelopes import ENVELOPES_CTE
from feedlens.plans.events import EVENTS_CTE
from feedlens.plans.ratings import RATING_FILES_CTE, complete_file_ratings, timed_file_ratings
from feedlens.session import new_run_dir
from feedlens.sources.sinks import latest_per_key, latest_snapshot, write_snapshot
from feedlens.sources.tables import read_table, stream_table
from feedlens.streaming import counts, runner
from feedlens.streaming.current import current_ratings, keep_current
from feedlens.streaming.refit import continual_refit
from feedlens.streaming.silences import alert_silences, silence_alerts
from feedlens.streaming.state import keyed_state

AVAILABLE_NOW = runner.AVAILABLE_NOW


# --- reusable entry points ---------------------------------------------------

def running_event_counts_job(source: DataFrame, interval: str, checkpoint: str, out: str):
    """Running count per event text over decoded lines of ``source``; the full table
    of counts is stored after every batch under ``out/batch_id=N``."""
    events = decode.decode_events(source)[0]
    return counts.snapshot_each_batch(counts.running_counts(events, "event"), out,
                                      checkpoint, interval)


def two_feed_totals_job(feed1: DataFrame, feed2: DataFrame, interval: str, checkpoint: str,
                        out: str):
    """Left join of feed 1's running counts with feed 2's, with a null-skipping total."""
    return tagged_feed_totals_job(counts.tag_and_union({1: feed1, 2: feed2}), interval, checkpoint, out)


def tagged_feed_totals_job(lines: DataFrame, interval: str, checkpoint: str, out: str):
    """The same for one source that carries both feeds, told apart by its ``feed`` column."""
    agg = counts.two_feed_counts(decode.decode_events(lines)[0], "event")
    return counts.snapshot_each_batch(
        agg, out, checkpoint, interval, post=lambda b: counts.left_joined_totals(b, "event"))


def request_counts_job(feeds: list[DataFrame], key: str, interval: str, out: str,
                       checkpoint: str | None = None, strict_paths: bool = False):
    """Running requests per ``key`` over the union of several log feeds, with the
    full table stored after every batch (batches where no line parsed included)."""
    merged = feeds[0]
    for f in feeds[1:]:
        merged = merged.unionByName(f)
    requests = decode.decode_requests(merged, strict_paths)[0]
    return counts.snapshot_each_batch(counts.running_counts(requests, key), out,
                                      checkpoint or out + "/_checkpoint", interval)


def joined_request_counts_job(feeds: list[DataFrame], key: str, interval: str, out: str,
                              checkpoint: str, window: str = "1 second",
                              delay: str = "10 seconds", strict_paths: bool = True):
    """The legacy three-feed join tally per ``key``, kept up to date on live feeds.

    Per-feed request counts are kept per (``window``, key) until the watermark
    closes the window; each closed window's tally,
    ``a * max(b,1) * max(c,1) * (2 if b > 0 else 1)``, is folded per key and
    stored under its batch id. The running tally is the sum over stored batches
    (``joined_tally_so_far``). No joined rows are ever built. Rows that come more than
    ``delay`` after newer ones may be too late for their window.
    """
    tagged = counts.tag_and_union(dict(enumerate(feeds, start=1)), "_feed")
    requests = decode.decode_requests(tagged.drop("feed").withColumnRenamed("_feed", "feed"),
                                      strict_paths)[0]
    feed = F.col("feed")
    per_window = (requests.withWatermark("arrived_at", delay)
                  .groupBy(F.window("arrived_at", window).alias("w"), key)
                  .agg(F.count_if(feed == 1).alias("a"), F.count_if(feed == 2).alias("b"),
                       F.count_if(feed == 3).alias("c")))

    def fold(batch: DataFrame, batch_id: int):
        tally = (batch.where(F.col("a") > 0).groupBy(key)
                 .agg(F.sum(tally_term()).alias("joined")))
        write_snapshot(tally, batch_id, out)

    writer = per_window.writeStream.outputMode("append").foreachBatch(fold)
    return runner.run(writer, checkpoint, interval)


def joined_tally_so_far(spark: SparkSession, out: str, key: str = "path") -> DataFrame:
    return (spark.read.parquet(out).groupBy(key).agg(F.sum("joined").alias("joined"))
            .where(F.col("joined") > 0))


RECORD_COLUMNS = {"shard_id": "shardId", "sequence_number": "sequenceNumber",
                  "partition_key": "partitionKey", "arrived_at": "approximateArrivalTimestamp",
                  "data": "data"}


def envelope_source(spark: SparkSession, stream_name: str, region: str,
                    fmt: str = "kinesis", options: dict[str, str] | None = None,
                    columns: dict[str, str] | None = None) -> DataFrame:
    """Records of a sharded stream read from its latest position, as
    ``(shard_id, sequence_number, partition_key, arrived_at, data)`` with the
    payload as text. Needs the stream connector for ``fmt`` on the classpath;
    ``columns`` maps these names to the connector's own where they differ."""
    opts = {"streamName": stream_name, "region": region, "startingPosition": "LATEST"}
    opts.update(options or {})
    names = {**RECORD_COLUMNS, **(columns or {})}
    raw = spark.readStream.format(fmt).options(**opts).load()
    return raw.select(*[(F.col(names[c]).cast("string") if c == "data" else F.col(names[c]))
                        .alias(c) for c in RECORD_COLUMNS])


def envelope_counts_job(records: DataFrame, interval: str, bucket: str,
                        checkpoint: str | None = None):
    """Decode envelopes, quarantine bad records, keep running counts per event and
    store every non-empty snapshot under ``bucket/snapshots/batch_id=N``.

    ``bucket`` is any Hadoop URI the executors can write (``s3a://…``,
    ``hdfs://…``, a shared folder); every partition is written by its executor.
    Returns the two running queries, counts first, so that both can be watched and stopped.
    """
    checkpoint = checkpoint or f"{bucket}/_checkpoints"
    parsed = decode.parse_envelopes(records)
    rejects = parsed.where(~F.col("valid")).select("shard_id", "sequence_number", "data")
    quarantine = counts.append_rows(rejects, f"{bucket}/rejects", f"{checkpoint}/rejects", interval)
    good = parsed.where(F.col("valid")).select("event")
    counted = counts.snapshot_each_batch(counts.running_counts(good, "event"), f"{bucket}/snapshots",
                                         f"{checkpoint}/counts", interval, skip_empty=True)
    return counted, quarantine


def envelope_counts_from_stream(spark: SparkSession, stream_name: str, region: str,
                                interval: str, bucket: str, fmt: str = "kinesis"):
    """Running event counts of a live sharded stream, snapshots stored in ``bucket``."""
    return envelope_counts_job(envelope_source(spark, stream_name, region, fmt), interval,
                               bucket)


# --- named jobs over the stored tables ---------------------------------------

def event_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "event_running_counts")
    with runner.state_partitions(spark):
        running_event_counts_job(stream_table(spark, folder, "event_lines"), AVAILABLE_NOW,
                                 f"{run}/checkpoint", f"{run}/snapshots")
    return latest_snapshot(spark, f"{run}/snapshots")


def event_interval_counts(spark: SparkSession, folder: str, interval: str = "1 second"
                          ) -> DataFrame:
    """Valid events per type in each tumbling interval of arrival time (both feeds)."""
    run = new_run_dir(spark, "event_interval_counts")
    events = decode.decode_events(stream_table(spark, folder, "event_lines"))[0]
    counts.window_parts_each_batch(events, "arrived_at", ["event"], f"{run}/parts", f"{run}/checkpoint", interval)
    return counts.window_totals(spark, f"{run}/parts", ["event"])


def event_two_feed_totals(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "event_two_feed_totals")
    lines = stream_table(spark, folder, "event_lines")
    with runner.state_partitions(spark):
        tagged_feed_totals_job(lines, AVAILABLE_NOW, f"{run}/checkpoint", f"{run}/snapshots")
    return latest_snapshot(spark, f"{run}/snapshots")


def event_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed valid events with their weight from the static lookup."""
    run = new_run_dir(spark, "event_lookup_join")
    events = decode.decode_events(stream_table(spark, folder, "event_lines"))[0]
    weights = read_table(spark, folder, "event_weights")
    joined = counts.enrich(events, weights, "event").select(
        "feed", "arrived_at", "event_time", "event", "weight")
    counts.append_rows(joined, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def access_request_counts(spark: SparkSession, folder: str, key: str = "path") -> DataFrame:
    run = new_run_dir(spark, "access_request_counts")
    lines = stream_table(spark, folder, "access_lines").where(F.col("feed").isin(1, 2, 3))
    with runner.state_partitions(spark):
        request_counts_job([lines], key, AVAILABLE_NOW, f"{run}/snapshots", f"{run}/checkpoint")
    return latest_snapshot(spark, f"{run}/snapshots").select(
        F.col(key).cast("string").alias(key), "n")


def envelope_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    bucket = new_run_dir(spark, "envelope_event_counts")
    with runner.state_partitions(spark):
        envelope_counts_job(stream_table(spark, folder, "envelopes"), AVAILABLE_NOW, bucket)
    return latest_snapshot(spark, f"{bucket}/snapshots")


def envelope_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts where records redelivered under the same id count once."""
    run = new_run_dir(spark, "envelope_dedup_counts")
    good = decode.decode_envelopes(stream_table(spark, folder, "envelopes"))[0]
    agg = counts.distinct_id_counts(good, "event", "id")
    with runner.state_partitions(spark):
        counts.snapshot_each_batch(agg, f"{run}/snapshots", f"{run}/checkpoint")
    return latest_snapshot(spark, f"{run}/snapshots")


def rating_sliding_windows(spark: SparkSession, folder: str, length: str = "4 seconds",
                           slide: str = "2 seconds") -> DataFrame:
    """Live ratings per overlapping window of arrival time, with their mean rating."""
    run = new_run_dir(spark, "rating_sliding_windows")
    rated = decode.decode_rating_lines(stream_table(spark, folder, "rating_lines"))[0]
    counts.window_parts_each_batch(rated, "rated_at", [], f"{run}/parts", f"{run}/checkpoint", length, slide,
                                   sums={"rating_sum": "rating"})
    return counts.window_totals(spark, f"{run}/parts", []).select(
        "window_start", "window_end", "n", (F.col("rating_sum") / F.col("n")).alias("mean_rating"))


def feed_silence_alerts(spark: SparkSession, folder: str, limit_seconds: int = 300) -> DataFrame:
    """Alerts for every source and channel that sent nothing for more than the limit."""
    channels = {"event_lines": "feed", "access_lines": "feed", "envelopes": "shard_id", "rating_lines": "''"}
    arrivals = [stream_table(spark, folder, source).selectExpr(
        f"'{source}' AS source", f"CAST({channel} AS string) AS channel", "arrived_at") for source, channel in channels.items()]
    out = new_run_dir(spark, "feed_silence_alerts")
    alert_silences(reduce(DataFrame.union, arrivals), out, f"{out}/checkpoint", limit_seconds)
    return silence_alerts(spark, out, limit_seconds)


def ratings_current(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's current rating of every movie, the stored ones kept up to date from the live feed."""
    run = new_run_dir(spark, "ratings_current")
    live = decode.decode_rating_lines(stream_table(spark, folder, "rating_lines"))[0]
    keep_current(live, timed_file_ratings(spark, folder), f"{run}/ratings", f"{run}/checkpoint")
    return current_ratings(spark, f"{run}/ratings")


# --- the final results in plain SQL (DuckDB dialect) --------------------------
RATINGS_CURRENT_SQL = RATING_FILES_CTE + """,
stamped AS (
  SELECT userId, movieId, rating,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{1,11}([.][0-9]{1,6})?')
              THEN make_timestamp(CAST(CAST("timestamp" AS DECIMAL(30, 6)) * 1000000 AS BIGINT)) END AS rated_at
  FROM typed WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  UNION ALL SELECT userId, movieId, rating, rated_at FROM live
)
SELECT userId, movieId, rating, rated_at FROM stamped
QUALIFY row_number() OVER (PARTITION BY userId, movieId
                           ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

EVENT_RUNNING_COUNTS_SQL = EVENTS_CTE + """
SELECT event, COUNT(*) AS n FROM valid GROUP BY event"""

EVENT_INTERVAL_COUNTS_SQL = EVENTS_CTE + """
SELECT date_trunc('second', arrived_at) AS window_start,
       date_trunc('second', arrived_at) + INTERVAL 1 SECOND AS window_end,
       event, COUNT(*) AS n
FROM valid GROUP BY ALL"""

EVENT_TWO_FEED_TOTALS_SQL = EVENTS_CTE + """
SELECT event, n1, NULLIF(n2, 0) AS n2, n1 + n2 AS total FROM (
  SELECT event, COUNT(*) FILTER (WHERE feed = 1) AS n1, COUNT(*) FILTER (WHERE feed = 2) AS n2
  FROM valid GROUP BY event
) WHERE n1 > 0"""

EVENT_LOOKUP_JOIN_SQL = EVENTS_CTE + """
SELECT v.feed, v.arrived_at, v.event_time, v.event, w.weight
FROM valid v JOIN event_weights w ON v.event = w.event"""

REQUEST_COUNTS_SQL = REQUESTS_CTE + """
SELECT path, COUNT(*) AS n FROM requests GROUP BY path"""

ENVELOPE_EVENT_COUNTS_SQL = ENVELOPES_CTE + """
SELECT event, COUNT(*) AS n FROM valid GROUP BY event"""

ENVELOPE_DEDUP_COUNTS_SQL = ENVELOPES_CTE + """
SELECT event, COUNT(DISTINCT id) + COUNT(*) FILTER (WHERE id IS NULL) AS n
FROM valid GROUP BY event"""

RATING_SLIDING_WINDOWS_SQL = RATING_FILES_CTE + """,
starts AS (
  SELECT rating, make_timestamp(CAST(floor(epoch_us(rated_at) / 2000000) * 2000000 AS BIGINT)) AS s
  FROM live
),
members AS (
  SELECT rating, s AS ws FROM starts
  UNION ALL
  SELECT rating, s - INTERVAL 2 SECOND FROM starts
)
SELECT ws AS window_start, ws + INTERVAL 4 SECOND AS window_end,
       COUNT(*) AS n, AVG(rating) AS mean_rating
FROM members GROUP BY ws"""


def access_custom_state_counts(spark: SparkSession, folder: str, column: str = "ip"
                               ) -> DataFrame:
    """Running requests per ``column`` value kept by a user state update function."""
    run = new_run_dir(spark, "access_custom_state_counts")
    requests = decode.decode_requests(stream_table(spark, folder, "access_lines"))[0]
    with runner.state_partitions(spark):
        counts.updates_each_batch(keyed_state(requests, column), f"{run}/updates",
                                  f"{run}/checkpoint")
    return latest_per_key(spark, f"{run}/updates", ["key"])


def stream_als_refit(spark: SparkSession, folder: str, interval: str = "available_now"
                     ) -> DataFrame:
    """Refit the recommender from the live rating feed; report the ratings held."""
    run = new_run_dir(spark, "stream_als_refit")
    live = decode.decode_rating_lines(stream_table(spark, folder, "rating_lines"))[0]
    continual_refit(live, complete_file_ratings(spark, folder), run, interval)
    return spark.read.parquet(f"{run}/ratings").agg(F.count(F.lit(1)).alias("total_ratings"))


CUSTOM_STATE_COUNTS_SQL = REQUESTS_CTE + """
SELECT ip AS key, COUNT(*) AS n FROM requests GROUP BY ip"""

STREAM_ALS_REFIT_SQL = RATING_FILES_CTE + """
SELECT (SELECT COUNT(*) FROM complete) + (SELECT COUNT(*) FROM live) AS total_ratings"""

SILENCE_ALERTS_SQL = """
WITH arrivals AS (
  SELECT DISTINCT source, channel, timezone('UTC', arrived_at) AS t FROM (
    SELECT 'event_lines' AS source, CAST(feed AS VARCHAR) AS channel, arrived_at FROM event_lines
    UNION ALL SELECT 'access_lines', CAST(feed AS VARCHAR), arrived_at FROM access_lines
    UNION ALL SELECT 'envelopes', shard_id, arrived_at FROM envelopes
    UNION ALL SELECT 'rating_lines', '', arrived_at FROM rating_lines)
),
following AS (
  SELECT *, lead(t) OVER (PARTITION BY source, channel ORDER BY t) AS next, max(t) OVER () AS present FROM arrivals
)
SELECT source, channel, t AS silent_since, t + INTERVAL 5 MINUTE AS alert_at FROM following
WHERE coalesce(next, present) > t + INTERVAL 5 MINUTE"""
