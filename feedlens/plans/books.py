"""Text jobs over the ``books`` table: lines, tokens, frequencies, vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import vocab
from feedlens.sources.sinks import stored
from feedlens.sources.tables import read_table

LEFT_CORPUS = "harbor_tales"
RIGHT_CORPUS = "stage_plays"
PRUNE_K = 8


def _books(spark: SparkSession, folder: str, corpora: list[str] | None = None) -> DataFrame:
    books = read_table(spark, folder, "books")
    if corpora:
        books = books.where(F.col("corpus").isin(*corpora))
    return books


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every book split into numbered lines (the start of all text jobs)."""
    return vocab.corpus_lines(_books(spark, folder))


def _tokens(spark, folder, corpora=None):
    return vocab.corpus_tokens(vocab.corpus_lines(_books(spark, folder, corpora)))


def _tokens_once(spark, folder):
    """Tokens of every book, one row of each repeated book."""
    return vocab.corpus_tokens(vocab.corpus_lines(_books(spark, folder).dropDuplicates(["book_id"])))


def _frequency(spark, folder, corpora=None):
    return vocab.word_frequency(_tokens(spark, folder, corpora))


def _pruned(spark, folder, corpora=None, k=PRUNE_K):
    return vocab.exclude_popular(_frequency(spark, folder, corpora), k)


def book_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept word occurrence after cleaning and the length filter."""
    return _tokens(spark, folder)


def book_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return _frequency(spark, folder)


def book_frequency_ceiling(spark: SparkSession, folder: str, ceiling: int = 500) -> DataFrame:
    return vocab.frequency_ceiling(_frequency(spark, folder), ceiling)


def book_exclude_popular(spark: SparkSession, folder: str, k: int = PRUNE_K) -> DataFrame:
    return _pruned(spark, folder, k=k)


def book_topk_frequent(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return vocab.most_frequent(_frequency(spark, folder), k)


def book_topk_rarest(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return vocab.rarest(_frequency(spark, folder), k)


def book_first_words(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return vocab.first_words(_frequency(spark, folder), k)


def book_last_words(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    return vocab.last_words(_frequency(spark, folder), k)


def book_vocabulary_report(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                           right: str = RIGHT_CORPUS, k: int = PRUNE_K) -> DataFrame:
    """Left-only, right-only and shared words of two separately pruned corpora."""
    return vocab.vocabulary_report(_pruned(spark, folder, [left, right], k), left, right)


def book_statistics(spark: SparkSession, folder: str, corpora: list[str] | None = None,
                    k: int = PRUNE_K) -> DataFrame:
    """Word-length statistics and top words of the pruned vocabulary, per corpus."""
    return vocab.corpus_statistics(_pruned(spark, folder, corpora, k))


def book_title_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus, its books' titles in book order joined by commas.

    Repeated rows of a book count once; null titles are skipped. Each corpus's
    titles are folded by one aggregate (with partial buffers per partition).
    """
    titled = (_books(spark, folder).where(F.col("title").isNotNull())
              .select("corpus", "book_id", "title").dropDuplicates(["corpus", "book_id"]))
    folded = titled.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.sort_array(F.collect_list(F.struct("book_id", "title"))).alias("t"))
    return folded.select("corpus", "n_titles",
                         F.array_join(F.col("t.title"), ",").alias("titles"))


def book_distinct_words_approx(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct words per corpus, straight from the tokens.

    No exact distinct step and no shuffle of words: each task keeps one small
    sketch per corpus, and only the sketches are merged.
    """
    return (_tokens(spark, folder).groupBy("corpus")
            .agg(F.approx_count_distinct("word", rsd).alias("approx_words")))


def vocab_common(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                 right: str = RIGHT_CORPUS) -> DataFrame:
    sides = vocab.vocabulary_sides(_pruned(spark, folder, [left, right]), left, right)
    return sides.where(F.col("n_left").isNotNull() & F.col("n_right").isNotNull())


def vocab_exclusive(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                    right: str = RIGHT_CORPUS) -> DataFrame:
    sides = vocab.vocabulary_sides(_pruned(spark, folder, [left, right]), left, right)
    one_sided = sides.where(F.col("n_left").isNull() | F.col("n_right").isNull())
    return one_sided.select(vocab.side_label(F.col("n_left"), F.col("n_right")).alias("side"),
                            "word", F.coalesce("n_left", "n_right").alias("n"))


def vocab_left_join(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                    right: str = RIGHT_CORPUS) -> DataFrame:
    sides = vocab.vocabulary_sides(_pruned(spark, folder, [left, right]), left, right)
    return sides.where(F.col("n_left").isNotNull())


def vocab_right_join(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                     right: str = RIGHT_CORPUS) -> DataFrame:
    sides = vocab.vocabulary_sides(_pruned(spark, folder, [left, right]), left, right)
    return sides.where(F.col("n_right").isNotNull())


def vocab_full_join(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                    right: str = RIGHT_CORPUS) -> DataFrame:
    return vocab.vocabulary_sides(_pruned(spark, folder, [left, right]), left, right)


def vocab_topk_combined(spark: SparkSession, folder: str, k: int = 8, left: str = LEFT_CORPUS,
                        right: str = RIGHT_CORPUS) -> DataFrame:
    """Shared words with the highest and the lowest combined frequency."""
    common = (vocab_common(spark, folder, left, right)
              .select("word", (F.col("n_left") + F.col("n_right")).alias("n"))
              .withColumn("corpus", F.lit("shared")))
    high = vocab.most_frequent(common, k).withColumn("direction", F.lit("high"))
    low = vocab.rarest(common, k).withColumn("direction", F.lit("low"))
    return high.unionByName(low).select("direction", "rank", "word",
                                        F.col("n").alias("total"))


def vocab_intersect(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                    right: str = RIGHT_CORPUS) -> DataFrame:
    """Distinct words present in both corpora's unpruned token lists (INTERSECT)."""
    return (_tokens(spark, folder, [left, right]).groupBy("word")
            .agg(F.bool_or(F.col("corpus") == left).alias("in_left"),
                 F.bool_or(F.col("corpus") == right).alias("in_right"))
            .where("in_left AND in_right").select("word"))


def vocab_union_all(spark: SparkSession, folder: str, left: str = LEFT_CORPUS,
                    right: str = RIGHT_CORPUS) -> DataFrame:
    """Both corpora's frequency tables stacked, every row kept (UNION ALL)."""
    return _frequency(spark, folder, [left, right]).select("corpus", "word", "n")


def book_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart from all others, best first."""
    return vocab.keywords(_tokens_once(spark, folder), k)


def book_phrases(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` set phrases and names of each corpus: word pairs far more frequent than chance."""
    books = _books(spark, folder).dropDuplicates(["book_id"])
    return vocab.phrases(stored(vocab.word_pairs(books), "word_pairs"), k)


def corpus_pair_overlap(spark: SparkSession, folder: str, k: int = PRUNE_K) -> DataFrame:
    return vocab.pair_overlap(_pruned(spark, folder, k=k))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over views named after the
# tables. The text rules are those of feedlens.functions.text.

LINES_CTE = """
WITH lines AS (
  SELECT book_id, corpus,
         CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
         unnest(parts) AS line
  FROM (SELECT book_id, corpus, string_split(body, chr(10)) AS parts
        FROM books WHERE body IS NOT NULL)
)"""

TOKENS_CTE = LINES_CTE + """,
cleaned AS (
  SELECT book_id, corpus, line_no,
         translate(replace(line, chr(65279) || chr(13), ''),
                   chr(9) || chr(13) || chr(10) || '()''",.*', ' ') AS c
  FROM lines
),
split_words AS (
  SELECT book_id, corpus, line_no,
         unnest(string_split(lower(trim(regexp_replace(c,
           '[\\t\\n\\x{0b}\\x{0c}\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+',
           ' ', 'g'))), ' ')) AS word
  FROM cleaned WHERE c <> ''
),
tokens AS (SELECT * FROM split_words WHERE length(word) > 3),
freq AS (SELECT corpus, word, COUNT(*) AS n FROM tokens GROUP BY corpus, word),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word) AS rk FROM freq
),
pruned AS (
  SELECT f.corpus, f.word, f.n FROM freq f
  JOIN (SELECT corpus, n AS cut FROM ranked WHERE rk = 8) c ON f.corpus = c.corpus
  WHERE f.n < c.cut
),
sides AS (
  SELECT word,
         SUM(CASE WHEN corpus = 'harbor_tales' THEN n END) AS n_left,
         SUM(CASE WHEN corpus = 'stage_plays' THEN n END) AS n_right
  FROM pruned WHERE corpus IN ('harbor_tales', 'stage_plays') GROUP BY word
)"""

BOOK_LINES_SQL = LINES_CTE + """
SELECT book_id, corpus, line_no, line FROM lines"""

BOOK_TOKENS_SQL = TOKENS_CTE + """
SELECT book_id, corpus, line_no, word FROM tokens"""

WORD_FREQUENCY_SQL = TOKENS_CTE + """
SELECT corpus, word, n FROM freq"""

FREQUENCY_CEILING_SQL = TOKENS_CTE + """
SELECT corpus, word, n FROM freq WHERE n < 500"""

EXCLUDE_POPULAR_SQL = TOKENS_CTE + """
SELECT corpus, word, n FROM pruned"""

TOPK_FREQUENT_SQL = TOKENS_CTE + """
SELECT corpus, CAST(rk AS INTEGER) AS rank, word, n FROM ranked WHERE rk <= 8"""

TOPK_RAREST_SQL = TOKENS_CTE + """
SELECT corpus, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY n, word) AS rk FROM freq
) WHERE rk <= 4"""

FIRST_WORDS_SQL = TOKENS_CTE + """
SELECT corpus, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY word) AS rk FROM freq
) WHERE rk <= 4"""

LAST_WORDS_SQL = TOKENS_CTE + """
SELECT corpus, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY word DESC) AS rk FROM freq
) WHERE rk <= 8"""

VOCABULARY_REPORT_SQL = TOKENS_CTE + """,
labelled AS (
  SELECT word,
         CASE WHEN n_right IS NULL THEN 'left_only'
              WHEN n_left IS NULL THEN 'right_only' ELSE 'both' END AS side,
         COALESCE(n_left, 0) + COALESCE(n_right, 0) AS tokens
  FROM sides
),
side_names AS (SELECT * FROM (VALUES ('left_only'), ('right_only'), ('both')) t(side))
SELECT s.side,
       CAST(COUNT(l.word) AS BIGINT) AS n_words,
       CAST(COALESCE(SUM(l.tokens), 0) AS BIGINT) AS n_tokens,
       COALESCE(list_slice(list_sort(list(l.word) FILTER (WHERE l.word IS NOT NULL)), 1, 5),
                []::VARCHAR[]) AS sample
FROM side_names s LEFT JOIN labelled l ON s.side = l.side
GROUP BY s.side"""

STATISTICS_SQL = TOKENS_CTE + """,
top AS (
  SELECT corpus, list(struct_pack(word := word, n := n) ORDER BY n DESC, word) AS top5
  FROM (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY n DESC, word) AS r
        FROM pruned) WHERE r <= 5 GROUP BY corpus
)
SELECT p.corpus, AVG(length(p.word)) AS mean_length,
       STDDEV_SAMP(length(p.word)) AS stddev_length, ANY_VALUE(t.top5) AS top5
FROM pruned p JOIN top t ON p.corpus = t.corpus GROUP BY p.corpus"""

TITLE_LIST_SQL = """
SELECT corpus, CAST(COUNT(*) AS BIGINT) AS n_titles,
       string_agg(title, ',' ORDER BY book_id) AS titles
FROM (SELECT DISTINCT corpus, book_id, title FROM books WHERE title IS NOT NULL)
GROUP BY corpus"""

VOCAB_COMMON_SQL = TOKENS_CTE + """
SELECT word, n_left, n_right FROM sides WHERE n_left IS NOT NULL AND n_right IS NOT NULL"""

VOCAB_EXCLUSIVE_SQL = TOKENS_CTE + """
SELECT CASE WHEN n_right IS NULL THEN 'left_only' ELSE 'right_only' END AS side,
       word, COALESCE(n_left, n_right) AS n
FROM sides WHERE n_left IS NULL OR n_right IS NULL"""

VOCAB_LEFT_JOIN_SQL = TOKENS_CTE + """
SELECT word, n_left, n_right FROM sides WHERE n_left IS NOT NULL"""

VOCAB_RIGHT_JOIN_SQL = TOKENS_CTE + """
SELECT word, n_left, n_right FROM sides WHERE n_right IS NOT NULL"""

VOCAB_FULL_JOIN_SQL = TOKENS_CTE + """
SELECT word, n_left, n_right FROM sides"""

VOCAB_TOPK_COMBINED_SQL = TOKENS_CTE + """,
common AS (SELECT word, n_left + n_right AS total FROM sides
           WHERE n_left IS NOT NULL AND n_right IS NOT NULL)
SELECT 'high' AS direction, CAST(rk AS INTEGER) AS rank, word, total FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, word) AS rk FROM common) WHERE rk <= 8
UNION ALL
SELECT 'low', CAST(rk AS INTEGER), word, total FROM (
  SELECT *, row_number() OVER (ORDER BY total, word) AS rk FROM common) WHERE rk <= 8"""

VOCAB_INTERSECT_SQL = TOKENS_CTE + """
SELECT word FROM tokens WHERE corpus = 'harbor_tales'
INTERSECT
SELECT word FROM tokens WHERE corpus = 'stage_plays'"""

VOCAB_UNION_ALL_SQL = TOKENS_CTE + """
SELECT corpus, word, n FROM freq WHERE corpus = 'harbor_tales'
UNION ALL
SELECT corpus, word, n FROM freq WHERE corpus = 'stage_plays'"""

PAIR_OVERLAP_SQL = TOKENS_CTE + """,
sizes AS (SELECT corpus, COUNT(*) AS size FROM pruned GROUP BY corpus),
shared AS (
  SELECT a.corpus AS l, b.corpus AS r, COUNT(*) AS n_both
  FROM pruned a JOIN pruned b ON a.word = b.word AND a.corpus <> b.corpus
  GROUP BY a.corpus, b.corpus
)
SELECT x.corpus AS "left", y.corpus AS "right",
       CAST(COALESCE(s.n_both, 0) AS BIGINT) AS n_both,
       CAST(x.size - COALESCE(s.n_both, 0) AS BIGINT) AS n_left_only,
       CAST(y.size - COALESCE(s.n_both, 0) AS BIGINT) AS n_right_only
FROM sizes x JOIN sizes y ON x.corpus <> y.corpus
LEFT JOIN shared s ON s.l = x.corpus AND s.r = y.corpus"""

KEYWORDS_SQL = TOKENS_CTE.replace("FROM books", "FROM (SELECT DISTINCT ON (book_id) * FROM books)") + """,
uses AS (SELECT book_id, word, COUNT(*) AS n FROM tokens GROUP BY ALL),
spreads AS (SELECT word, COUNT(*) AS d, (SELECT COUNT(DISTINCT book_id) FROM uses) AS books FROM uses GROUP BY word),
scored AS (
  SELECT book_id, word, n, round(n * ln(books / d), 6) AS score
  FROM uses JOIN spreads USING (word) WHERE d < books
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank, word, n, score
FROM scored QUALIFY rank <= 10"""

PHRASES_SQL = (TOKENS_CTE.replace("FROM books", "FROM (SELECT DISTINCT ON (book_id) * FROM books)")
               .split("tokens AS")[0].replace("unnest(string_split(lower", "(string_split(lower")) + """
texts AS (
  SELECT corpus, book_id, list_filter(flatten(list(word ORDER BY line_no)), lambda w: length(w) > 3) AS words
  FROM split_words GROUP BY ALL
),
pairs AS (
  SELECT corpus, p[1] AS first, p[2] AS second, COUNT(*) AS n
  FROM (SELECT corpus, unnest(list_transform(range(1, len(words)), lambda i: [words[i], words[i + 1]])) AS p FROM texts)
  GROUP BY ALL
),
sums AS (
  SELECT *, CAST(SUM(n) OVER (PARTITION BY corpus, first) AS DOUBLE) AS r,
         CAST(SUM(n) OVER (PARTITION BY corpus, second) AS DOUBLE) AS c,
         CAST(SUM(n) OVER (PARTITION BY corpus) AS DOUBLE) AS t
  FROM pairs
),
scored AS (
  SELECT corpus, first, second, n, round(2 * (n * ln(n * t / (r * c))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
    + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END), 3) AS score
  FROM sums WHERE n >= 5 AND n > r * c / t
)
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY score DESC, first, second) AS INTEGER) AS rank,
       first, second, n, score
FROM scored QUALIFY rank <= 20"""
