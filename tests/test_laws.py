"""Jobs whose output is not fixed, checked by their laws against brute force."""

import os

import pytest
from pyspark.sql import functions as F

from feedlens.functions import decode
from feedlens.plans import access, books, envelopes, events, recommend
from tests.compare import duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_estimate_within_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    approx = {r.corpus: r.approx_words for r in
              books.book_distinct_words_approx(spark, folder).collect()}
    exact = {r.corpus: r.n for r in books.book_word_frequency(spark, folder)
             .groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.15 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ips_estimate_within_bound(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r.day, r.path): (r.approx_ips, r.requests) for r in
           access.access_distinct_ips_approx(spark, folder).collect()}
    exact = {(r.day, r.path): (r.n, r.requests) for r in
             access.valid_requests(spark, folder)
             .groupBy(F.to_date("event_time").alias("day"), "path")
             .agg(F.count_distinct("ip").alias("n"), F.count(F.lit(1)).alias("requests"))
             .collect()}
    assert got.keys() == exact.keys()
    for k, (n, req) in exact.items():
        assert got[k][1] == req
        assert abs(got[k][0] - n) <= max(0.15 * n, 0)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_are_actual_values_with_rank_within_one_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    q = {r.status: r for r in access.access_bytes_quantiles_approx(spark, folder).collect()}
    values = {}
    for r in access.valid_requests(spark, folder).select("status", "bytes_sent").collect():
        values.setdefault(r.status, []).append(r.bytes_sent)
    assert q.keys() == values.keys()
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        row = q[status]
        assert row.n == n and row.p50 <= row.p95 <= row.p99
        for p, got in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            assert got in vals
            target = p * n
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_published_envelopes_decode_back(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pub = envelopes.envelope_publish(spark, folder)
    ev = events.valid_events(spark, folder)
    assert pub.count() == ev.count()
    rec = pub.select(F.lit("s").alias("shard_id"), F.lit("0").alias("sequence_number"),
                     F.current_timestamp().alias("arrived_at"), "data")
    back, bad = decode.decode_envelopes(rec)
    assert bad.count() == 0
    assert back.select("id").distinct().count() == pub.count()
    got = sorted(back.select("event_time", "event", "sent_time").collect())
    want = sorted(ev.select("event_time", "event", F.col("arrived_at").alias("sent_time"))
                  .collect())
    assert got == want
    keys = pub.select("partition_key", F.get_json_object("data", "$.id").alias("id"))
    assert keys.groupBy("id").agg(F.count_distinct("partition_key").alias("k")) \
        .where("k > 1").count() == 0
    files = pub.select("partition_key", F.col("_metadata.file_path").alias("f"))
    assert files.groupBy("partition_key").agg(F.count_distinct("f").alias("n")) \
        .where("n > 1").count() == 0


def test_als_jobs_follow_their_laws(spark, data_dir):
    from feedlens.plans.ratings import RATING_FILES_CTE
    folder = os.path.join(data_dir, "sf0.01")
    cte = RATING_FILES_CTE + ", train AS (SELECT * FROM split_rows WHERE part = 'train')"
    factors = recommend.als_factors(spark, folder)
    kinds = {r.kind: r.n for r in factors.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    _, rows = duck(folder, cte + """
        SELECT (SELECT COUNT(DISTINCT userId) FROM train), (SELECT COUNT(DISTINCT movieId) FROM train),
               (SELECT COUNT(*) FROM split_rows t WHERE part = 'test'
                  AND userId IN (SELECT userId FROM train) AND movieId IN (SELECT movieId FROM train))""")
    users, items, scored = rows[0]
    assert kinds == {"user": users, "item": items}
    ev = recommend.als_train_evaluate(spark, folder).first()
    assert ev.n_scored == scored and ev.rmse > 0
    assert recommend.als_predictions(spark, folder).count() == scored
    recs = recommend.als_recommend_all(spark, folder)
    per_user = recs.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    assert per_user.count() == users
    assert per_user.where(F.col("n") != min(10, items)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_lag_counts_are_exact_and_quantiles_ordered(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.feed: r for r in events.event_arrival_lag(spark, folder).collect()}
    _, rows = duck(folder, events.EVENTS_CTE + """
        SELECT feed, COUNT(*),
               MAX(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6,
               COUNT(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600e6),
               COUNT(*) FILTER (WHERE epoch_us(arrived_at) < epoch_us(event_time))
        FROM valid GROUP BY feed""")
    assert set(got) == {r[0] for r in rows}
    for feed, n, mx, over, ahead in rows:
        r = got[feed]
        assert (r.n, r.over_1h, r.ahead) == (n, over, ahead)
        assert r.max_lag_s == pytest.approx(mx)
        assert r.p50_lag_s <= r.p95_lag_s <= r.p99_lag_s <= r.max_lag_s
