"""Every job with a plain-SQL statement of its result agrees with DuckDB running
that SQL over the same tables: on the smallest scale and on a small copy full of
nulls, repeated rows and repeated keys."""

import os

import pytest

from feedlens.plans import access, books, envelopes, events, incidents, ratings, recommend, streams
from tests.compare import assert_same

PAIRS = [
    (books.book_lines, books.BOOK_LINES_SQL),
    (books.book_tokens, books.BOOK_TOKENS_SQL),
    (books.book_word_frequency, books.WORD_FREQUENCY_SQL),
    (books.book_frequency_ceiling, books.FREQUENCY_CEILING_SQL),
    (books.book_exclude_popular, books.EXCLUDE_POPULAR_SQL),
    (books.book_vocabulary_report, books.VOCABULARY_REPORT_SQL),
    (books.book_statistics, books.STATISTICS_SQL),
    (books.book_topk_frequent, books.TOPK_FREQUENT_SQL),
    (books.book_topk_rarest, books.TOPK_RAREST_SQL),
    (books.book_first_words, books.FIRST_WORDS_SQL),
    (books.book_last_words, books.LAST_WORDS_SQL),
    (books.book_title_list, books.TITLE_LIST_SQL),
    (books.vocab_common, books.VOCAB_COMMON_SQL),
    (books.vocab_exclusive, books.VOCAB_EXCLUSIVE_SQL),
    (books.vocab_left_join, books.VOCAB_LEFT_JOIN_SQL),
    (books.vocab_right_join, books.VOCAB_RIGHT_JOIN_SQL),
    (books.vocab_full_join, books.VOCAB_FULL_JOIN_SQL),
    (books.vocab_topk_combined, books.VOCAB_TOPK_COMBINED_SQL),
    (books.vocab_intersect, books.VOCAB_INTERSECT_SQL),
    (books.vocab_union_all, books.VOCAB_UNION_ALL_SQL),
    (books.corpus_pair_overlap, books.PAIR_OVERLAP_SQL),
    (books.book_phrases, books.PHRASES_SQL),
    (books.book_keywords, books.KEYWORDS_SQL),
    (events.event_decode, events.EVENT_DECODE_SQL),
    (events.event_time_hourly_counts, events.EVENT_HOURLY_SQL),
    (events.event_encode_lines, events.EVENT_ENCODE_SQL),
    (events.event_late_lines, events.LATE_LINES_SQL),
    (events.event_feed_silences, events.FEED_SILENCES_SQL),
    (access.access_log_decode, access.ACCESS_DECODE_SQL),
    (access.access_status_path_hourly, access.STATUS_PATH_HOURLY_SQL),
    (access.access_top_ips, access.TOP_IPS_SQL),
    (access.access_error_share_hourly, access.ERROR_SHARE_HOURLY_SQL),
    (access.access_bytes_filters, access.BYTES_FILTERS_SQL),
    (access.access_bytes_squared, access.BYTES_SQUARED_SQL),
    (access.access_key_by_column, access.KEY_BY_PATH_SQL),
    (access.access_encode_lines, access.ACCESS_ENCODE_SQL),
    (access.access_joined_counts, access.JOINED_COUNTS_SQL),
    (access.access_rejects_by_reason, access.REJECTS_BY_REASON_SQL),
    (access.access_path_join_summary, access.PATH_JOIN_SUMMARY_SQL),
    (access.access_path_funnel, access.PATH_FUNNEL_SQL),
    (access.access_size_outliers, access.SIZE_OUTLIERS_SQL),
    (access.access_visits, access.VISITS_SQL),
    (incidents.access_failures_last_event, incidents.LAST_EVENT_SQL),
    (incidents.access_in_feed_silences, incidents.IN_SILENCES_SQL),
    (events.event_rejects_by_reason, events.EVENT_REJECTS_BY_REASON_SQL),
    (envelopes.envelope_decode, envelopes.ENVELOPE_DECODE_SQL),
    (envelopes.envelope_redeliveries, envelopes.REDELIVERIES_SQL),
    (ratings.rating_csv_scan, ratings.RATING_CSV_SCAN_SQL),
    (ratings.rating_csv_untyped_scan, ratings.RATING_UNTYPED_SQL),
    (ratings.rating_decode, ratings.RATING_DECODE_SQL),
    (ratings.rating_first_rows, ratings.FIRST_ROWS_SQL),
    (ratings.ratings_split, ratings.RATINGS_SPLIT_SQL),
    (ratings.rating_users_distinct, ratings.USERS_DISTINCT_SQL),
    (ratings.ratings_csv_export, ratings.CSV_EXPORT_SQL),
    (ratings.rating_encode_lines, ratings.ENCODE_LINES_SQL),
    (ratings.ratings_with_titles, ratings.WITH_TITLES_SQL),
    (ratings.movies_rating_gaps, ratings.RATING_GAPS_SQL),
    (ratings.movie_rating_summary, ratings.MOVIE_SUMMARY_SQL),
    (ratings.movies_rated_together, ratings.RATED_TOGETHER_SQL),
    (ratings.rating_genre_report, ratings.GENRE_REPORT_SQL),
    (streams.feed_silence_alerts, streams.SILENCE_ALERTS_SQL),
    (ratings.rating_union_all, ratings.UNION_ALL_SQL),
    (ratings.movie_title_upper, ratings.TITLE_UPPER_SQL),
    (recommend.rmse_baseline, ratings.RMSE_BASELINE_SQL),
    (streams.event_running_counts, streams.EVENT_RUNNING_COUNTS_SQL),
    (streams.event_interval_counts, streams.EVENT_INTERVAL_COUNTS_SQL),
    (streams.event_two_feed_totals, streams.EVENT_TWO_FEED_TOTALS_SQL),
    (streams.event_lookup_join, streams.EVENT_LOOKUP_JOIN_SQL),
    (streams.access_request_counts, streams.REQUEST_COUNTS_SQL),
    (streams.access_custom_state_counts, streams.CUSTOM_STATE_COUNTS_SQL),
    (streams.envelope_event_counts, streams.ENVELOPE_EVENT_COUNTS_SQL),
    (streams.envelope_dedup_counts, streams.ENVELOPE_DEDUP_COUNTS_SQL),
    (streams.rating_sliding_windows, streams.RATING_SLIDING_WINDOWS_SQL),
    (streams.ratings_current, streams.RATINGS_CURRENT_SQL),
    (streams.stream_als_refit, streams.STREAM_ALS_REFIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)
