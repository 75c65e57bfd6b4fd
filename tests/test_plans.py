"""Plan shapes: no Python evaluation outside the user-function paths, no Cartesian
products, filters and column pruning reaching the Parquet scans."""

import contextlib
import io
import os

import pytest

from feedlens.plans import access, books, events, ratings


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [books.book_vocabulary_report, books.book_statistics, books.corpus_pair_overlap,
        books.vocab_intersect, access.access_top_ips, access.access_joined_counts,
        access.access_bytes_filters, access.access_status_path_hourly,
        access.access_error_share_hourly,
        events.event_time_hourly_counts, events.event_feed_silences,
        ratings.movie_rating_summary,
        ratings.ratings_with_titles, ratings.movies_rating_gaps]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_corpus_filter_and_columns_reach_the_scan(spark, data_dir):
    from feedlens.operators import vocab
    lines = vocab.corpus_lines(books._books(spark, os.path.join(data_dir, "sf0.001"),
                                            [books.LEFT_CORPUS, books.RIGHT_CORPUS]))
    text = plan_text(lines)
    assert "PushedFilters: [In(corpus" in text or "PushedFilters: [IsNotNull(corpus), In(corpus" \
        in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("title" not in s and "fetched_at" not in s for s in schemas)


def test_rank_filters_become_group_limits(spark, data_dir):
    text = plan_text(books.book_exclude_popular(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text


def test_top_ips_is_a_top_k_sort(spark, data_dir):
    text = plan_text(access.access_top_ips(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_feed_silences_match_consecutive_arrivals(spark, scratch):
    import datetime as dt

    from feedlens import schemas

    t0 = dt.datetime(2026, 3, 2)

    def at(seconds, micros=0):
        return t0 + dt.timedelta(seconds=seconds, microseconds=micros)

    # made-up feed lines: repeated arrival times, gaps exactly at and just over
    # the limit, a gap spanning several empty slices, a line that does not parse
    # and a line with no arrival time
    arrivals = {1: [at(0), at(0), at(10), at(310), at(610, 1), at(2000), at(2001)],
                2: [at(5), at(299), at(900), at(900, 1), at(1199, 999_999), at(5000)]}
    rows = [(feed, t, "2026-03-02 00:00:00;play") for feed, ts in arrivals.items() for t in ts]
    rows += [(1, at(3000), "not a line"), (2, None, "2026-03-02 00:00:00;stop")]
    spark.createDataFrame(rows, schemas.EVENT_LINES).repartition(3) \
        .write.parquet(f"{scratch}/event_lines.parquet")

    got = sorted((r.feed, r.silent_from, r.silent_until, round(r.gap_seconds, 6))
                 for r in events.event_feed_silences(spark, scratch).collect())
    want = []
    for feed, ts in arrivals.items():
        ts = sorted(set(ts + ([at(3000)] if feed == 1 else [])))
        for a, b in zip(ts, ts[1:]):
            if b - a > dt.timedelta(seconds=300):
                want.append((feed, a, b, round((b - a).total_seconds(), 6)))
    assert got == sorted(want)
    assert (1, at(310), at(610, 1), 300.000001) in got
    assert not any(r[1] == at(10) for r in got)
