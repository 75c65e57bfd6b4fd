"""Exports give back every row, whatever line ends their text holds."""

import datetime as dt

from feedlens import schemas
from feedlens.plans import access, events, ratings

T0 = dt.datetime(2024, 1, 1)


def test_event_lines_keep_line_ends(spark, scratch):
    texts = ["play", "a\rb", "a\nb", "a\r\nb"]
    spark.createDataFrame([(1, T0, f"2024-01-01 00:00:00.5;{t}") for t in texts], schemas.EVENT_LINES) \
        .write.parquet(f"{scratch}/event_lines.parquet")
    got = sorted(r.line for r in events.event_encode_lines(spark, scratch).collect())
    assert got == sorted(f"2024-01-01 00:00:00.500000;{t}" for t in texts)


def test_access_lines_keep_line_ends(spark, scratch):
    line = '10.0.0.1 - [2024-01-01 00:00:00.000000] "/a" 200 5 "x{}y"'
    lines = [line.format(end) for end in ("", "\r", "\n")]
    spark.createDataFrame([(2, T0, text) for text in lines], schemas.ACCESS_LINES) \
        .write.parquet(f"{scratch}/access_lines.parquet")
    valid = access.valid_requests(spark, scratch).count()
    got = [r.line for r in access.access_encode_lines(spark, scratch).collect()]
    assert len(got) == valid and set(got) <= set(lines)


def test_rating_files_keep_line_ends(spark, scratch):
    times = ["5", "5\r6", "5\n6", "\r", " 5 ", 'a"b']
    rows = [("r.csv", 1, "userId,movieId,rating,timestamp")] + [
        ("r.csv", i + 2, f"1,{i},4,{t}x") for i, t in enumerate(times)]
    spark.createDataFrame(rows, schemas.RATING_FILES).write.parquet(f"{scratch}/rating_files.parquet")
    got = sorted((r.movieId, r.timestamp) for r in ratings.ratings_csv_export(spark, scratch).collect())
    assert got == [(i, t + "x") for i, t in enumerate(times)]
