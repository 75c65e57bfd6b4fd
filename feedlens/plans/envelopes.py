"""Batch jobs over the sharded record stream's JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.plans.events import valid_events
from feedlens.session import new_run_dir, spread
from feedlens.sources.sinks import write_by_key, write_decoded
from feedlens.sources.tables import read_table


def envelope_decode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed events with send time and id, and a rejects table of bad records, stored
    in one pass below ``out`` (partition ``valid=false`` holds the rejects)."""
    parsed = decode.parse_envelopes(spread(read_table(spark, folder, "envelopes")))
    out = out or new_run_dir(spark, "envelope_decode") + "/decoded"
    good, _ = write_decoded(parsed, ["shard_id", "sequence_number", "arrived_at", "event_time",
                                     "event", "sent_time", "id"],
                            ["shard_id", "sequence_number", "data"], out)
    return good


def envelopes_for(events: DataFrame) -> DataFrame:
    """JSON envelopes for typed events ``(feed, arrived_at, event_time, event)``.

    The id is unique within the output: a content hash of the row plus the row's
    position in its input split (stable when a task is re-run on the same split),
    so even identical rows get distinct ids. The partition key is derived from
    the id alone.
    """
    content = F.md5(F.concat_ws("|", F.col("feed").cast("string"),
                                decode.format_time(F.col("arrived_at")), F.col("event"),
                                decode.format_time(F.col("event_time"))))
    record_id = F.concat(content, F.lit("-"), F.lower(F.hex(F.monotonically_increasing_id())))
    with_id = events.withColumn("id", record_id)
    return with_id.select(
        F.substring(F.md5(F.col("id")), 1, 8).alias("partition_key"),
        decode.encode_envelope(decode.encode_event(F.col("event_time"), F.col("event")),
                               F.col("arrived_at"), F.col("id")).alias("data"))


def envelope_publish(spark: SparkSession, folder: str, out: str | None = None,
                     shards: int | None = None) -> DataFrame:
    """Publish decoded feed events as envelopes, grouped by partition key into shards."""
    out = out or new_run_dir(spark, "envelope_publish") + "/records"
    write_by_key(envelopes_for(valid_events(spark, folder)), out, "partition_key", shards)
    return spark.read.parquet(out)


ENVELOPES_CTE = """
WITH j AS (
  SELECT shard_id, sequence_number, timezone('UTC', arrived_at) AS arrived_at, data,
         try(json_extract_string(data, '$.value')) AS v,
         try(json_extract_string(data, '$.timestamp')) AS ts,
         try(json_extract_string(data, '$.id')) AS id,
         try(json_valid(data)) AND json_type(data) = 'OBJECT' AS is_obj
  FROM envelopes
),
p AS (SELECT *, string_split(replace(v, chr(10), ''), ';') AS parts FROM j WHERE is_obj),
valid AS (
  SELECT shard_id, sequence_number, arrived_at,
         CAST(strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP)
           AS event_time,
         parts[2] AS event,
         CAST(strptime(ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMP)
           AS sent_time,
         id
  FROM p
  WHERE len(parts) >= 2
    AND regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND try_strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
    AND regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND try_strptime(ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
)"""

ENVELOPE_DECODE_SQL = ENVELOPES_CTE + """
SELECT shard_id, sequence_number, arrived_at, event_time, event, sent_time, id FROM valid"""


def envelope_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: records, valid records, distinct record ids, records that
    repeat an id already delivered, and exact copies of a shard position.

    Shows how much the at-least-once stream redelivers, which is what
    deduplicating counts have to absorb.
    """
    parsed = decode.parse_envelopes(spread(read_table(spark, folder, "envelopes")))
    ok = F.col("valid")
    per_shard = parsed.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(ok).alias("n_valid"),
        F.count_distinct(F.when(ok, F.col("id"))).alias("n_ids"),
        F.count_if(ok & F.col("id").isNotNull()).alias("n_with_id"),
        F.count_distinct("sequence_number").alias("n_positions"))
    return per_shard.select(
        "shard_id", "n_records", "n_valid", "n_ids",
        (F.col("n_with_id") - F.col("n_ids")).alias("n_redelivered"),
        (F.col("n_records") - F.col("n_positions")).alias("n_copies"))


REDELIVERIES_SQL = """
WITH j AS (
  SELECT shard_id, sequence_number, arrived_at, data,
         try(json_extract_string(data, '$.value')) AS v,
         try(json_extract_string(data, '$.timestamp')) AS ts,
         try(json_extract_string(data, '$.id')) AS id,
         CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS is_obj
  FROM envelopes
),
p AS (SELECT *, string_split(replace(v, chr(10), ''), ';') AS parts FROM j),
flagged AS (
  SELECT shard_id, sequence_number, id,
         COALESCE(is_obj AND len(parts) >= 2
           AND regexp_full_match(parts[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
           AND try_strptime(parts[1], ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
           AND regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
           AND try_strptime(ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL,
           false) AS ok
  FROM p
)
SELECT shard_id, COUNT(*) AS n_records, COUNT(*) FILTER (WHERE ok) AS n_valid,
       COUNT(DISTINCT CASE WHEN ok THEN id END) AS n_ids,
       COUNT(*) FILTER (WHERE ok AND id IS NOT NULL)
         - COUNT(DISTINCT CASE WHEN ok THEN id END) AS n_redelivered,
       COUNT(*) - COUNT(DISTINCT sequence_number) AS n_copies
FROM flagged GROUP BY shard_id"""
