"""Cleaning, tokenizing, pruning and vocabulary comparisons on small built inputs."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import vocab

BOOK_SCHEMA = "book_id bigint, corpus string, body string"


def tokens_of(spark, line):
    books = spark.createDataFrame([(1, "c", line)], BOOK_SCHEMA)
    rows = vocab.corpus_tokens(vocab.corpus_lines(books)).collect()
    return [r.word for r in rows]


@pytest.mark.parametrize("line,expected", [
    ("\ufeff\r", []),                                   # the BOM+CR pair goes
    ("\ufeffTitle\r", ["\ufefftitle"]),                  # a lone BOM stays
    ("It's\t(Quite)  late.\r", ["quite", "late"]),       # "its" is too short
    ("one,two well-known; why?", ["onetwo", "well-known;", "why?"]),
    ("***", []),
    ("* * *", []),
    ("\u00c9t\u00e9\u00a0chaud", ["chaud"]),             # no-break space splits
    ("\u00c9t\u00e9s\u00a0chaud\u001cFIN!", ["\u00e9t\u00e9s", "chaud", "fin!"]),
    ("a.b.c.d", ["abcd"]),
    ("\u201cQuoted\u201d \u2014 dash", ["\u201cquoted\u201d", "dash"]),
])
def test_clean_and_tokenize(spark, line, expected):
    assert tokens_of(spark, line) == expected


def test_space_only_line_gives_no_token_but_is_not_dropped_before_trim(spark):
    lines = spark.createDataFrame([("   ",)], "line string")
    from feedlens.functions.text import clean_line, normalize
    row = lines.select(clean_line(F.col("line")).alias("c")).first()
    assert row.c == "   "   # kept by the empty-line test
    assert lines.select(normalize(F.col("line")).alias("n")).first().n == ""


def test_lines_split_on_lf_only(spark):
    books = spark.createDataFrame(
        [(1, "c", "a\r\nb\n"), (2, "c", ""), (3, "c", None), (1, "c", "a\r\nb\n")], BOOK_SCHEMA)
    rows = sorted(vocab.corpus_lines(books).collect())
    assert [(r.book_id, r.line_no, r.line) for r in rows] == [
        (1, 1, "a\r"), (1, 1, "a\r"), (1, 2, "b"), (1, 2, "b"), (1, 3, ""), (1, 3, ""),
        (2, 1, "")]


def freq_table(spark, counts):
    return spark.createDataFrame([("c", w, n) for w, n in counts.items()],
                                 "corpus string, word string, n bigint")


COUNTS = {"alpha": 5, "bravo": 4, "charlie": 4, "echo": 2, "foxtrot": 1}


@pytest.mark.parametrize("k,kept,mean,dev", [
    (1, ["bravo", "charlie", "echo", "foxtrot"], 5.75, 1.5),
    (2, ["echo", "foxtrot"], 5.5, 2.121320),
    (3, ["echo", "foxtrot"], 5.5, 2.121320),
    (4, ["foxtrot"], 7.0, None),
    (5, [], None, None),
    (8, [], None, None),
])
def test_exclude_popular_and_statistics(spark, k, kept, mean, dev):
    pruned = vocab.exclude_popular(freq_table(spark, COUNTS), k)
    assert sorted(r.word for r in pruned.collect()) == kept
    stats = vocab.corpus_statistics(pruned).collect()
    if not kept:
        assert stats == []
        return
    (row,) = stats
    assert row.mean_length == pytest.approx(mean)
    assert (row.stddev_length is None) if dev is None else row.stddev_length == pytest.approx(dev)
    assert [t.word for t in row.top5] == sorted(kept, key=lambda w: (-COUNTS[w], w))[:5]


def test_ranked_words_break_ties_by_word(spark):
    freq = freq_table(spark, COUNTS)
    top = [r.word for r in vocab.most_frequent(freq, 3).orderBy("rank").collect()]
    low = [r.word for r in vocab.rarest(freq, 2).orderBy("rank").collect()]
    last = [r.word for r in vocab.last_words(freq, 2).orderBy("rank").collect()]
    assert top == ["alpha", "bravo", "charlie"]
    assert low == ["foxtrot", "echo"]
    assert last == ["foxtrot", "echo"]


def test_vocabulary_report_sides_partition_the_vocabulary(spark):
    pruned = spark.createDataFrame(
        [("L", "only", 3), ("L", "both", 2), ("R", "both", 5), ("R", "right", 1),
         ("X", "both", 9)], "corpus string, word string, n bigint")
    rows = {r.side: r for r in vocab.vocabulary_report(pruned, "L", "R").collect()}
    assert (rows["left_only"].n_words, rows["left_only"].n_tokens) == (1, 3)
    assert (rows["right_only"].n_words, rows["right_only"].n_tokens) == (1, 1)
    assert (rows["both"].n_words, rows["both"].n_tokens, rows["both"].sample) == (1, 7, ["both"])
    empty = vocab.vocabulary_report(pruned, "L", "nobody").collect()
    assert {r.side: r.n_words for r in empty} == {"left_only": 2, "right_only": 0, "both": 0}
    assert {r.side: r.sample for r in empty}["both"] == []


def test_pair_overlap_is_symmetric_and_matches_sets(spark):
    rows = [("a", w, 1) for w in ["x", "y", "z"]] + [("b", w, 1) for w in ["y", "z", "q"]] \
        + [("c", "q", 1)]
    pruned = spark.createDataFrame(rows, "corpus string, word string, n bigint")
    got = {(r.left, r.right): (r.n_both, r.n_left_only, r.n_right_only)
           for r in vocab.pair_overlap(pruned).collect()}
    sets = {"a": {"x", "y", "z"}, "b": {"y", "z", "q"}, "c": {"q"}}
    for a in sets:
        for b in sets:
            if a != b:
                assert got[(a, b)] == (len(sets[a] & sets[b]), len(sets[a] - sets[b]),
                                       len(sets[b] - sets[a]))
    assert len(got) == 6
