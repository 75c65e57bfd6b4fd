"""Properties over generated small corpora."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlens.operators import vocab

WORDS = st.sampled_from(["alpha", "bravo", "delta", "gamma", "kilo", "lima", "oscar",
                         "papa", "romeo", "sierra", "tango", "victor", "whisky", "zulu"])
CORPUS = st.lists(st.tuples(st.sampled_from(["L", "R", "X"]), WORDS), min_size=1, max_size=80)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=CORPUS, k=st.integers(min_value=1, max_value=4),
       parts=st.integers(min_value=1, max_value=5))
def test_sides_partition_the_pruned_vocabulary(spark, rows, k, parts):
    freq = vocab.word_frequency(spark.createDataFrame(
        [(1, c, 1, w) for c, w in rows], "book_id long, corpus string, line_no int, word string")
        .repartition(parts))
    pruned = vocab.exclude_popular(freq, k)
    kept = {}
    for r in pruned.collect():
        kept.setdefault(r.corpus, set()).add(r.word)
    left, right = kept.get("L", set()), kept.get("R", set())
    report = {r.side: r for r in vocab.vocabulary_report(pruned, "L", "R").collect()}
    assert report["left_only"].n_words == len(left - right)
    assert report["right_only"].n_words == len(right - left)
    assert report["both"].n_words == len(left & right)
    assert report["both"].sample == sorted(left & right)[:5]
    # the same counts whatever the input partitioning
    again = vocab.exclude_popular(vocab.word_frequency(spark.createDataFrame(
        [(1, c, 1, w) for c, w in rows], "book_id long, corpus string, line_no int, word string")
        .coalesce(1)), k)
    assert sorted(again.collect()) == sorted(pruned.collect())
    # pruning follows the rule: strictly under the k-th largest frequency
    counts = {}
    for c, w in rows:
        counts.setdefault(c, {}).setdefault(w, 0)
        counts[c][w] += 1
    for c, by_word in counts.items():
        ns = sorted(by_word.values(), reverse=True)
        expected = {w for w, n in by_word.items() if len(ns) > k and n < ns[k - 1]} \
            if len(ns) >= k else set()
        assert kept.get(c, set()) == expected


ARRIVALS = st.lists(st.tuples(st.sampled_from([1, 2, None]),
                              st.integers(min_value=-5_000_000, max_value=50_000_000)),
                    min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(arrivals=ARRIVALS, gap=st.integers(min_value=1, max_value=20),
       parts=st.integers(min_value=1, max_value=4), group=st.integers(min_value=1, max_value=4))
def test_feed_silences_equal_consecutive_arrival_gaps(spark, tmp_path_factory, arrivals, gap,
                                                      parts, group):
    import datetime as dt

    from feedlens import schemas
    from feedlens.plans import events

    t0 = dt.datetime(2026, 3, 2)
    folder = str(tmp_path_factory.mktemp("silences"))
    rows = [(feed, t0 + dt.timedelta(microseconds=us), "x") for feed, us in arrivals]
    spark.createDataFrame(rows, schemas.EVENT_LINES).repartition(parts) \
        .write.parquet(f"{folder}/event_lines.parquet")
    got = sorted((r.feed or 0, r.silent_from, r.silent_until)
                 for r in events.event_feed_silences(spark, folder, gap, group).collect())
    want = []
    for feed in (1, 2, None):
        ts = sorted({us for f, us in arrivals if f == feed})
        want += [(feed or 0, t0 + dt.timedelta(microseconds=a), t0 + dt.timedelta(microseconds=b))
                 for a, b in zip(ts, ts[1:]) if b - a > gap * 1_000_000]
    assert got == sorted(want)
