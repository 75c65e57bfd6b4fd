"""Corpora of lines, word frequencies and vocabulary comparisons.

Corpora are values of a ``corpus`` column, so one plan serves two books or a
million. Per-corpus rankings use ``row_number`` filtered to a small rank; the
optimizer turns that into a per-partition group limit below the shuffle, so
only the top few rows per corpus and partition ever meet in one task, however
large a corpus's vocabulary grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import MIN_WORD_LENGTH, tokens
from feedlens.session import spread


def corpus_lines(books: DataFrame, id_col: str = "book_id", corpus_col: str = "corpus",
                 body_col: str = "body") -> DataFrame:
    """One row per line of each document: ``(book_id, corpus, line_no, line)``.

    Bodies split on LF only, so a CR stays at the end of its line; a trailing
    LF gives a last empty line, an empty body one empty line, a null body none.
    ``line_no`` is 1-based.
    """
    exploded = books.select(
        F.col(id_col).alias("book_id"), F.col(corpus_col).alias("corpus"),
        F.posexplode(F.split(F.col(body_col), "\n", -1)).alias("pos", "line"))
    return exploded.select("book_id", "corpus",
                           (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def corpus_tokens(lines: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Clean and tokenize lines: one row per kept word occurrence.

    Lines are spread over the cluster first when they arrive in few partitions
    (a few huge files), because tokenizing is the costly step.
    """
    spread_lines = spread(lines)
    return spread_lines.select(
        "book_id", "corpus", "line_no",
        F.explode(tokens(F.col("line"), min_len)).alias("word"))


def word_frequency(token_rows: DataFrame) -> DataFrame:
    """``(corpus, word, n)``: occurrences per word and corpus (partial, then final)."""
    return token_rows.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("n"))


def frequency_ceiling(freq: DataFrame, ceiling: int = 500) -> DataFrame:
    """Words whose frequency stays strictly under ``ceiling`` (a HAVING clause)."""
    return freq.where(F.col("n") < ceiling)


def rank_words(freq: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` words of each corpus under ``order``: ``(corpus, rank, word, n)``."""
    w = Window.partitionBy("corpus").orderBy(*order)
    return (freq.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("corpus", "rank", "word", "n"))


def most_frequent(freq: DataFrame, k: int) -> DataFrame:
    return rank_words(freq, k, F.col("n").desc(), F.col("word").asc())


def rarest(freq: DataFrame, k: int) -> DataFrame:
    return rank_words(freq, k, F.col("n").asc(), F.col("word").asc())


def first_words(freq: DataFrame, k: int) -> DataFrame:
    return rank_words(freq, k, F.col("word").asc())


def last_words(freq: DataFrame, k: int) -> DataFrame:
    return rank_words(freq, k, F.col("word").desc())


def exclude_popular(freq: DataFrame, k: int = 8) -> DataFrame:
    """Drop each corpus's ``k`` most frequent words and every word tied with the k-th.

    The cut is the k-th value of the corpus's frequencies sorted descending (ties
    fill several places); words with ``n < cut`` stay. A corpus with ``k`` or
    fewer distinct words keeps nothing.
    """
    cuts = (most_frequent(freq, k).where(F.col("rank") == k)
            .select("corpus", F.col("n").alias("cut")))
    return (freq.join(cuts, "corpus")
            .where(F.col("n") < F.col("cut"))
            .select("corpus", "word", "n"))


def vocabulary_sides(pruned: DataFrame, left: str, right: str) -> DataFrame:
    """``(word, n_left, n_right)`` for every word kept by either corpus.

    One aggregate keyed by word, not an outer join: each side's count is a
    conditional sum, null where that corpus did not keep the word.
    """
    two = pruned.where(F.col("corpus").isin(left, right))
    return two.groupBy("word").agg(
        F.sum(F.when(F.col("corpus") == left, F.col("n"))).alias("n_left"),
        F.sum(F.when(F.col("corpus") == right, F.col("n"))).alias("n_right"))


def side_label(n_left: Column, n_right: Column) -> Column:
    return (F.when(n_right.isNull(), F.lit("left_only"))
            .when(n_left.isNull(), F.lit("right_only"))
            .otherwise(F.lit("both")))


SIDES = ("left_only", "right_only", "both")


def vocabulary_report(pruned: DataFrame, left: str, right: str,
                      n_samples: int = 5) -> DataFrame:
    """Three rows, one per side: distinct words, token total, first words in order."""
    spark = pruned.sparkSession
    labelled = (vocabulary_sides(pruned, left, right)
                .withColumn("side", side_label(F.col("n_left"), F.col("n_right")))
                .withColumn("tokens", F.coalesce(F.col("n_left"), F.lit(0))
                            + F.coalesce(F.col("n_right"), F.lit(0))))
    counts = labelled.groupBy("side").agg(F.count(F.lit(1)).alias("n_words"),
                                          F.sum("tokens").alias("n_tokens"))
    w = Window.partitionBy("side").orderBy(F.col("word"))
    samples = (labelled.withColumn("rank", F.row_number().over(w))
               .where(F.col("rank") <= n_samples)
               .groupBy("side")
               .agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("s"))
               .select("side", F.col("s.word").alias("sample")))
    sides = spark.createDataFrame([(s,) for s in SIDES], "side string")
    return (sides.join(counts, "side", "left").join(samples, "side", "left")
            .select("side",
                    F.coalesce(F.col("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
                    F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
                    F.coalesce(F.col("sample"), F.array().cast("array<string>"))
                    .alias("sample")))


def corpus_statistics(pruned: DataFrame, top: int = 5) -> DataFrame:
    """Per corpus: mean and sample deviation of word length over its distinct kept
    words (unweighted), and its ``top`` most frequent words as ``(word, n)`` structs.

    The deviation is null for a single word.
    """
    lengths = pruned.groupBy("corpus").agg(
        F.avg(F.length("word")).alias("mean_length"),
        F.stddev_samp(F.length("word")).alias("stddev_length"))
    best = (most_frequent(pruned, top).groupBy("corpus")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("t"))
            .select("corpus", F.transform("t", lambda x: F.struct(
                x["word"].alias("word"), x["n"].alias("n"))).alias("top5")))
    return lengths.join(best, "corpus").select("corpus", "mean_length",
                                               "stddev_length", "top5")


def pair_overlap(pruned: DataFrame, buckets: int = 64) -> DataFrame:
    """Shared and one-sided kept words for every ordered pair of distinct corpora.

    Rows are never paired with rows: each word is reduced to the set of corpora
    that kept it, identical sets are counted together, and only then are the
    (few) corpus names within each distinct set paired. Shared counts are summed
    per corpus pair; one-sided counts follow from each corpus's vocabulary size.
    """
    sets = (pruned.groupBy("word")
            .agg(F.array_sort(F.collect_set("corpus")).alias("members"))
            .groupBy("members").agg(F.count(F.lit(1)).alias("c")))
    shared = (sets.select(F.explode("members").alias("left"), "members", "c")
              .select("left", F.explode("members").alias("right"), "c")
              .where(F.col("left") != F.col("right"))
              .groupBy("left", "right").agg(F.sum("c").alias("n_both")))
    sizes = pruned.groupBy("corpus").agg(F.count(F.lit(1)).alias("size"))
    # Every left corpus goes to all buckets and every right one to its own, so the
    # pairs are formed by many tasks and no task holds all corpora as one list.
    lefts = sizes.select(F.col("corpus").alias("left"), F.col("size").alias("left_size"),
                         F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    rights = sizes.select(F.col("corpus").alias("right"), F.col("size").alias("right_size"),
                          F.pmod(F.hash("corpus"), F.lit(buckets)).alias("bucket"))
    pairs = lefts.join(rights, "bucket").where(F.col("left") != F.col("right")).drop("bucket")
    joined = pairs.join(shared, ["left", "right"], "left").fillna(0, ["n_both"])
    return joined.select(
        "left", "right", F.col("n_both").cast("bigint").alias("n_both"),
        (F.col("left_size") - F.col("n_both")).cast("bigint").alias("n_left_only"),
        (F.col("right_size") - F.col("n_both")).cast("bigint").alias("n_right_only"))


def keywords(token_rows: DataFrame, k: int = 10) -> DataFrame:
    """Per book, the ``k`` words with the highest ``n * ln(N / d)``: ``(book_id, rank, word, n, score)``.

    ``n`` counts the word in the book, ``d`` the books that have it, ``N`` all books with
    tokens. Scores are rounded to six decimals, ties go to the first word in order, and
    words that every book has are left out.
    """
    n = token_rows.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    spread_of = n.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    books = n.select("book_id").distinct().agg(F.count(F.lit(1)).alias("books"))
    scored = (n.join(spread_of.crossJoin(F.broadcast(books)).where("d < books"), "word")
              .withColumn("score", F.round(F.col("n") * F.log(F.col("books") / F.col("d")), 6)))
    order = Window.partitionBy("book_id").orderBy(F.col("score").desc(), F.col("word"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("book_id", "rank", "word", "n", "score"))


def word_pairs(books: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """How often each kept word follows another in a corpus: ``(corpus, first, second, n)``.

    Pairs also reach across line ends, but not from one book to the next.
    """
    words = F.flatten(F.transform(F.split("body", "\n", -1), lambda line: tokens(line, min_len)))
    following = F.transform(F.array(words), lambda w: F.arrays_zip(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))).alias("first"), F.slice(w, 2, F.size(w)).alias("second")))[0]
    return (spread(books).where("body IS NOT NULL").select("corpus", F.explode(following).alias("p"))
            .groupBy("corpus", "p.first", "p.second")
            .agg(F.count("*").alias("n")))


def phrases(pairs: DataFrame, k: int = 20, least: int = 5) -> DataFrame:
    """The ``k`` word pairs of each corpus whose words follow each other far more often than chance.

    ``pairs`` is read four times, so store it first. The score is the log-likelihood ratio of the
    pair against independent words, rounded to three decimals; ties go by the words. Pairs seen
    fewer than ``least`` times, or no more often than chance has it, are no phrases.
    """
    starts = pairs.groupBy("corpus", "first").agg(F.sum("n").cast("double").alias("r"))
    ends = pairs.groupBy("corpus", "second").agg(F.sum("n").cast("double").alias("c"))
    sizes = pairs.groupBy("corpus").agg(F.sum("n").cast("double").alias("total"))
    n, r, c, total = (F.col(x) for x in ("n", "r", "c", "total"))

    def term(seen: Column, one: Column, other: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * total / (one * other))).otherwise(0.0)

    score = 2 * (term(n, r, c) + term(r - n, r, total - c) + term(c - n, total - r, c)
                 + term(total - r - c + n, total - r, total - c))
    scored = (pairs.where(n >= least).join(starts, ["corpus", "first"]).join(ends, ["corpus", "second"])
              .join(sizes, "corpus").where(n > r * c / total).withColumn("score", F.round(score, 3)))
    order = Window.partitionBy("corpus").orderBy(F.col("score").desc(), "first", "second")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("corpus", "rank", "first", "second", "n", "score"))
