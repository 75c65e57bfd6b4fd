"""Declared schemas of the raw inputs and of the typed records decoded from them."""

from pyspark.sql import types as T

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

EVENT_LINES = T.StructType([
    T.StructField("feed", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

EVENT_WEIGHTS = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("weight", T.LongType()),
])

ACCESS_LINES = EVENT_LINES

ENVELOPES = T.StructType([
    T.StructField("shard_id", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

RATING_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RATING_LINES = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RAW_TABLES = {
    "books": BOOKS,
    "event_lines": EVENT_LINES,
    "event_weights": EVENT_WEIGHTS,
    "access_lines": ACCESS_LINES,
    "envelopes": ENVELOPES,
    "rating_files": RATING_FILES,
    "rating_lines": RATING_LINES,
    "movies": MOVIES,
}

# A decoded access-log request, as carried whole inside keyed and joined records.
REQUEST = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("agent", T.StringType()),
])

# The envelope payload: the event line, its send time and the record id.
ENVELOPE_PAYLOAD = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("id", T.StringType()),
])

# Typed ratings as the recommender consumes them.
RATING = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("timestamp", T.StringType()),
])
