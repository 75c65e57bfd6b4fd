"""Decoders on literal wire lines (made up for the tests, good and malformed) and
encode-then-decode round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.plans.envelopes import envelopes_for
from feedlens.plans.ratings import parse_rating_files

T0 = dt.datetime(2024, 1, 1, 0, 0, 8)


def lines(spark, values):
    return spark.createDataFrame([(1, T0, v) for v in values],
                                 "feed int, arrived_at timestamp, value string")


def test_event_lines(spark):
    good, bad = decode.decode_events(lines(spark, [
        "2024-01-01 00:00:07.179575;click", "2024-01-01 00:00:07;click;extra",
        "2024-01-01 00:00:07.5; Pause ", "2024-01-01 00:00:07.1;",
        "yesterday;click", "no separator", "2024-01-01;click", "", "2024-02-30 00:00:07;x",
        "2024-01-01 00:00:07.1234567;x", " 2024-01-01 00:00:07;x"]))
    got = sorted((r.event_time, r.event) for r in good.collect())
    assert got == sorted([
        (dt.datetime(2024, 1, 1, 0, 0, 7, 179575), "click"),
        (dt.datetime(2024, 1, 1, 0, 0, 7), "click"),
        (dt.datetime(2024, 1, 1, 0, 0, 7, 500000), " Pause "),
        (dt.datetime(2024, 1, 1, 0, 0, 7, 100000), "")])
    assert bad.count() == 7


LOG = '10.0.0.1 - [2024-01-01 00:00:07.179575] "{path}" 200 512 "bot/1.0 (x; y)"'


@pytest.mark.parametrize("line,ok,strict_ok", [
    (LOG.format(path="/home"), True, True),
    (LOG.format(path="/"), True, False),
    (LOG.format(path="/a_b"), True, False),
    (LOG.format(path="/q?x=1%20"), True, False),
    (LOG.format(path="GET /home HTTP/1.1"), False, False),
    (LOG.format(path="/home").replace(" 512 ", " - "), False, False),
    (LOG.format(path="/home").replace("[2024-01-01 00:00:07.179575]", "[soon]"), False, False),
    (LOG.format(path="/home").replace(".179575", ""), True, True),
    (LOG.format(path="/home").replace(" ", "\t", 1) + "\r", True, True),
    ('999.1.2.3  -  [2024-01-01 00:00:07] "/x" 404 0 ""   ', True, True),
    (LOG.format(path="/home")[:40], False, False),
    ('10.0.0.1 - - [2024-01-01 00:00:07] "/x" 200 1 "a"', False, False),
])
def test_access_lines(spark, line, ok, strict_ok):
    for strict, expected in [(False, ok), (True, strict_ok)]:
        good, bad = decode.decode_requests(lines(spark, [line]), strict)
        assert (good.count(), bad.count()) == ((1, 0) if expected else (0, 1))


def test_access_fields_and_agent_to_last_quote(spark):
    good, _ = decode.decode_requests(lines(spark, [
        '10.0.0.1 - [2024-01-01 00:00:07.5] "/home" 200 512 "a "quoted" agent" tail']))
    r = good.first()
    assert (r.ip, r.path, r.status, r.bytes_sent, r.agent) == (
        "10.0.0.1", "/home", 200, 512, 'a "quoted" agent')
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 7, 500000)


def test_envelopes(spark):
    records = spark.createDataFrame([
        ("s", "1", T0, '{"value":"2024-01-01 00:00:07.5;view\\n","timestamp":"2024-01-01 00:00:08.25","id":"x"}'),
        ("s", "2", T0, '{"timestamp":"2024-01-01 00:00:08","extra":1,"value":"2024-01-01 00:00:07;view\\n"}'),
        ("s", "3", T0, '{"value":'),
        ("s", "4", T0, ''),
        ("s", "5", T0, '{"value":"2024-01-01 00:00:07;view\\n"}'),
        ("s", "6", T0, '{"value":"hello","timestamp":"2024-01-01 00:00:08"}'),
    ], "shard_id string, sequence_number string, arrived_at timestamp, data string")
    good, bad = decode.decode_envelopes(records)
    rows = sorted(good.collect(), key=lambda r: r.sequence_number)
    assert [(r.sequence_number, r.event, r.id) for r in rows] == [("1", "view", "x"),
                                                                 ("2", "view", None)]
    assert rows[0].sent_time == dt.datetime(2024, 1, 1, 0, 0, 8, 250000)
    assert sorted(r.sequence_number for r in bad.collect()) == ["3", "4", "5", "6"]


def test_rating_lines(spark):
    df = spark.createDataFrame([(T0, v) for v in [
        "7:42:3.5", " 7 : 42 : 4 ", "7:42:-1", "7:42:3:x", "7:x:3", "7:42", "", "7;42;3",
        "99999999999:1:1"]], "arrived_at timestamp, value string")
    good, bad = decode.decode_rating_lines(df)
    assert sorted((r.userId, r.movieId, r.rating) for r in good.collect()) == [
        (7, 42, -1.0), (7, 42, 3.0), (7, 42, 3.5), (7, 42, 4.0)]
    assert bad.count() == 5


def test_rating_csv_whole_line_validation(spark):
    rows = [("f.csv", 1, "userId,movieId,rating,timestamp")] + [
        ("f.csv", i + 2, line) for i, line in enumerate(
            ["1,2,3.5,9", "x,2,3,9", "1,2", "1,2,3,4,5", "1,,3,9", "1, 2,3,9", "1,2,five,9",
             "", "\r", "3,4,4.5,12.0\r", "99999999999,1,1,1"])]
    files = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = parse_rating_files(files)
    got = sorted((r.line_no, r.userId, r.movieId, r.rating, r.timestamp) for r in good.collect())
    assert got == [(2, 1, 2, 3.5, "9"), (6, 1, None, 3.0, "9"), (11, 3, 4, 4.5, "12.0")]
    assert bad.count() == 6
    # the count does not depend on the columns read
    assert good.select("file_name").count() == good.count() == 3


def test_event_round_trip(spark):
    events = spark.createDataFrame(
        [(1, T0, dt.datetime(2024, 1, 1, 0, 0, 7, 5), " odd event"),
         (2, T0, dt.datetime(2024, 1, 1, 0, 0, 7), "")],
        "feed int, arrived_at timestamp, event_time timestamp, event string")
    encoded = events.select("feed", "arrived_at",
                            decode.encode_event(F.col("event_time"), F.col("event")).alias("value"))
    assert encoded.first().value.startswith("2024-01-01 00:00:07.000005;")
    back, bad = decode.decode_events(encoded)
    assert bad.count() == 0
    assert sorted(back.collect()) == sorted(events.collect())


def test_request_round_trip(spark):
    reqs = spark.createDataFrame(
        [("10.1.2.3", dt.datetime(2024, 1, 1, 0, 0, 7), "/", 200, 5000000, ""),
         ("1.2.3.4", dt.datetime(2024, 1, 1, 1, 0, 7, 10), "/a_b?x=%20", 404, 0,
          "Mozilla (été; \"q\")")],
        "ip string, event_time timestamp, path string, status int, bytes_sent bigint, agent string")
    encoded = reqs.select(F.lit(1).alias("feed"), F.lit(T0).alias("arrived_at"),
                          decode.encode_request().alias("value"))
    back, bad = decode.decode_requests(encoded)
    assert bad.count() == 0
    assert sorted(back.select(*decode.REQUEST_COLS).collect()) == sorted(reqs.collect())


def test_envelope_round_trip_and_unique_ids(spark):
    events = spark.createDataFrame(
        [(1, T0, dt.datetime(2024, 1, 1, 0, 0, 7, 5), "play")] * 3,
        "feed int, arrived_at timestamp, event_time timestamp, event string")
    env = envelopes_for(events)
    records = env.select(F.lit("s").alias("shard_id"), F.lit("1").alias("sequence_number"),
                         F.lit(T0).alias("arrived_at"), "data")
    back, bad = decode.decode_envelopes(records)
    rows = back.collect()
    assert bad.count() == 0 and len(rows) == 3
    assert len({r.id for r in rows}) == 3
    assert all((r.event_time, r.event, r.sent_time) ==
               (dt.datetime(2024, 1, 1, 0, 0, 7, 5), "play", T0) for r in rows)


def test_only_one_whole_json_object_is_an_envelope(spark):
    # Payloads made up for the test.
    good = '{"value": "2024-01-01 00:00:00;play\\n", "timestamp": "2024-01-01 00:00:01"}'
    bad = [good + " x", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]", good + "}",
           good[:-1] + ', "n": NaN}', good[:-1], good + ',"x":1', "", "null", "5", None]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate([good, " " + good + "\n", *bad])], "i int, data string")
    valid = {r.i for r in decode.parse_envelopes(rows).where("valid").collect()}
    assert valid == {0, 1}


def test_ratings_are_written_as_shortest_plain_decimals(spark):
    rows = spark.createDataFrame([(4.0,), (3.5,), (0.5,), (-2.0,), (1e10,), (1.25e8,), (12345678.0,), (1.5e-5,), (0.0,)],
                                 "r float")
    got = [r.t for r in rows.select(decode.plain_decimal(F.col("r")).alias("t")).collect()]
    assert got == ["4", "3.5", "0.5", "-2", "10000000000", "125000000", "12345678", "0.000015", "0"]
