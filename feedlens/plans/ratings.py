"""Batch jobs over rating files, the live rating feed and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import decode
from feedlens.operators import recommend as rec
from feedlens.operators import relational as rel
from feedlens.operators.overlap import closest_items
from feedlens.session import new_run_dir, spread
from feedlens.sources.sinks import export_lines, stored, write_csv, write_decoded, write_rejects
from feedlens.sources.tables import read_table

RATING_COLS = ["userId", "movieId", "rating", "timestamp"]


def _data_lines(files: DataFrame) -> DataFrame:
    """Rating-file lines without headers (line 1) and empty lines (a lone CR too)."""
    return files.where((F.col("line_no") != 1) & ~F.col("line").isin("", "\r"))


def parsed_rating_files(files: DataFrame) -> DataFrame:
    lines = _data_lines(spread(files))
    fields = decode.csv_rating_fields(F.col("line"))
    return lines.select("*", *[c.alias(n) for n, c in fields.items()])


TYPED_COLS = ["file_name", "line_no", *RATING_COLS]
REJECT_COLS = ["file_name", "line_no", "line"]


def parse_rating_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, whole-line-validated ratings with file and line, and the rejected lines."""
    return decode.split_valid(parsed_rating_files(files), TYPED_COLS, REJECT_COLS)


def typed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_rating_files(read_table(spark, folder, "rating_files"))[0]


def complete_file_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rec.complete_ratings(typed_ratings(spark, folder))


def timed_file_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Complete file ratings with ``rated_at``, null where the time is not epoch seconds."""
    seconds = F.when(F.col("timestamp").rlike(r"\A[0-9]{1,11}([.][0-9]{1,6})?\z"), F.col("timestamp"))
    return complete_file_ratings(spark, folder).select(
        "userId", "movieId", "rating",
        F.timestamp_micros((seconds.cast("decimal(18,6)") * 1_000_000).cast("bigint")).alias("rated_at"))


def rating_encode_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stored ratings written out as lines of the live feed, in text files."""
    out = out or new_run_dir(spark, "rating_encode_lines") + "/lines"
    lines = complete_file_ratings(spark, folder).select(
        decode.encode_rating(F.col("userId"), F.col("movieId"), F.col("rating")).alias("value"))
    return export_lines(lines, out).select(F.col("value").alias("line"))


def rating_csv_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ratings read with the declared schema, and a rejects table of malformed lines,
    stored in one pass below ``out`` (partition ``valid=false`` holds the rejects)."""
    out = out or new_run_dir(spark, "rating_csv_scan") + "/decoded"
    parsed = parsed_rating_files(read_table(spark, folder, "rating_files"))
    good, _ = write_decoded(parsed, TYPED_COLS, REJECT_COLS, out)
    return good


def header_names(files: DataFrame) -> list[str]:
    """Column names from the files' header lines; every file must agree."""
    heads = (files.where(F.col("line_no") == 1)
             .select(decode.strip_cr(F.col("line")).alias("h")).distinct().limit(2).collect())
    if len(heads) != 1:
        raise ValueError(f"rating files disagree on their header: {[h['h'] for h in heads]}")
    return heads[0]["h"].split(",")


def rating_csv_untyped_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings read by the header's names into text columns; lines with another
    number of fields than the header are dropped; empty fields are null."""
    files = read_table(spark, folder, "rating_files")
    names = header_names(files)
    lines = (_data_lines(spread(files))
             .withColumn("parts", F.split(decode.strip_cr(F.col("line")), ",", -1)))
    kept = lines.where(F.size("parts") == len(names))
    return kept.select("file_name", "line_no", *[
        F.nullif(F.get(F.col("parts"), i), F.lit("")).alias(n) for i, n in enumerate(names)])


def rating_decode(spark: SparkSession, folder: str, rejects_path: str | None = None
                  ) -> DataFrame:
    """Live rating lines as typed ratings stamped with arrival time; bad lines go to a
    rejects table."""
    good, bad = decode.decode_rating_lines(spread(read_table(spark, folder, "rating_lines")))
    write_rejects(bad, rejects_path, "rating_decode")
    return good


def rating_first_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` typed ratings in file, line and value order, numbered from 1."""
    order = [F.col(c).asc_nulls_first() for c in ["file_name", "line_no", *RATING_COLS]]
    top = rel.global_top_k(typed_ratings(spark, folder), n, order)
    return top.select(F.col("rank").alias("position"), "file_name", "line_no", *RATING_COLS)


def ratings_split(spark: SparkSession, folder: str) -> DataFrame:
    return rec.label_split(complete_file_ratings(spark, folder)).select(
        "userId", "movieId", "rating", "part")


def rating_users_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return complete_file_ratings(spark, folder).select("userId").distinct()


def ratings_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid ratings as headerless CSV, then read the files back typed."""
    out = out or new_run_dir(spark, "ratings_csv_export") + "/csv"
    data = typed_ratings(spark, folder).select(*RATING_COLS)
    write_csv(data, out)
    return (spark.read.schema(schemas.RATING).option("header", "false")
            .option("lineSep", "\n").option("multiLine", "true").option("mode", "FAILFAST").csv(out))


def _movies(spark, folder):
    return read_table(spark, folder, "movies")


def ratings_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating with its movie's title and genres (null when not catalogued)."""
    movies = _movies(spark, folder).select(F.col("movie_id").alias("mid"), "title", "genres")
    ratings = complete_file_ratings(spark, folder).select("userId", "movieId", "rating")
    return (ratings.join(movies, ratings["movieId"].cast("bigint") == movies["mid"], "left")
            .select("userId", "movieId", "rating", "title", "genres"))


def rating_genre_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how well each genre and release year is rated, with all subtotals.

    ``level`` tells what a row sums up. A rating counts once in each genre of its movie, but
    only once over all genres. Ratings are summed up per user first, which counts users
    exactly without bringing all ratings of a popular genre together.
    """
    year = F.nullif(F.regexp_extract("title", r"\(([0-9]{4})\)\s*\z", 1), F.lit("")).cast("int")
    genres = F.coalesce(F.array_distinct(F.split("genres", r"\|", -1)), F.array(F.lit(None).cast("string")))
    # one more entry per rating, which stands for all genres together
    entries = F.concat(F.transform(genres, lambda g: F.struct(g.alias("genre"), F.lit(True).alias("by_genre"))),
                       F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(False).alias("by_genre"))))
    rated = ratings_with_titles(spark, folder).select("userId", "rating", year.alias("year"), F.inline(entries))
    by = [F.col(c) for c in ("userId", "by_genre", "genre", "year")]
    per_user = rated.groupingSets([by, by[:3]], *by).agg(
        F.grouping("year").alias("all_years"), F.count("*").alias("n"), F.sum("rating").alias("total"))
    level = F.when(F.col("by_genre"), F.when(F.col("all_years") == 0, "genre_year").otherwise("genre")) \
        .otherwise(F.when(F.col("all_years") == 0, "year").otherwise("all"))
    return per_user.groupBy(level.alias("level"), "genre", "year").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def movies_rating_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies nobody rated, and rated movie ids missing from the catalogue."""
    rated = (complete_file_ratings(spark, folder)
             .select(F.col("movieId").cast("bigint").alias("movie_id")).distinct())
    ids = _movies(spark, folder).select("movie_id")
    unrated = ids.join(rated, "movie_id", "left_anti").select(
        F.lit("unrated").alias("side"), "movie_id")
    unknown = rated.join(ids, "movie_id", "left_anti").select(
        F.lit("unknown").alias("side"), "movie_id")
    return unrated.unionByName(unknown)


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated catalogue movie: ratings, distinct raters and mean rating."""
    per_movie = (complete_file_ratings(spark, folder)
                 .groupBy(F.col("movieId").cast("bigint").alias("movie_id"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("userId").alias("n_users"),
                      F.avg("rating").alias("mean_rating")))
    return (per_movie.join(_movies(spark, folder).select("movie_id", "title"), "movie_id")
            .select("movie_id", "title", "n", "n_users", "mean_rating"))


def movies_rated_together(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` others whose raters overlap most with its own, for "also rated" lists."""
    raters = stored(complete_file_ratings(spark, folder).select("movieId", "userId").distinct(), "movie_raters")
    return closest_items(raters, "movieId", "userId", k).select(
        F.col("item").alias("movieId"), "rank", F.col("other").alias("other_movieId"), "n_common", "overlap")


def stream_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_rating_lines(spread(read_table(spark, folder, "rating_lines")))[0]


def all_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """File ratings (complete rows) and live-feed ratings together, duplicates kept."""
    files = complete_file_ratings(spark, folder).select(
        "userId", "movieId", "rating", F.lit("file").alias("source"))
    live = stream_ratings(spark, folder).select(
        "userId", "movieId", "rating", F.lit("stream").alias("source"))
    return rel.union_all(files, live)


def rating_union_all(spark: SparkSession, folder: str) -> DataFrame:
    return all_ratings(spark, folder)


def movie_title_upper(spark: SparkSession, folder: str) -> DataFrame:
    return _movies(spark, folder).select("movie_id", F.upper("title").alias("title_upper"))


RATING_FILES_CTE = """
WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM rating_files WHERE line_no <> 1
),
split_lines AS (
  SELECT file_name, line_no, text, string_split(text, ',') AS p FROM lines WHERE text <> ''
),
typed AS (
  SELECT file_name, line_no,
         CASE WHEN p[1] = '' THEN NULL ELSE TRY_CAST(p[1] AS INTEGER) END AS userId,
         CASE WHEN p[2] = '' THEN NULL ELSE TRY_CAST(p[2] AS INTEGER) END AS movieId,
         CASE WHEN p[3] = '' THEN NULL ELSE TRY_CAST(p[3] AS FLOAT) END AS rating,
         NULLIF(p[4], '') AS "timestamp"
  FROM split_lines
  WHERE len(p) = 4
    AND (p[1] = '' OR (regexp_full_match(p[1], '[+-]?\\d+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL))
    AND (p[2] = '' OR (regexp_full_match(p[2], '[+-]?\\d+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL))
    AND (p[3] = '' OR regexp_full_match(p[3], '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
),
complete AS (
  SELECT userId, movieId, rating FROM typed
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
),
live AS (
  SELECT TRY_CAST(trim(p[1]) AS INTEGER) AS userId, TRY_CAST(trim(p[2]) AS INTEGER) AS movieId,
         TRY_CAST(trim(p[3]) AS FLOAT) AS rating, timezone('UTC', arrived_at) AS rated_at
  FROM (SELECT arrived_at, string_split(value, ':') AS p FROM rating_lines)
  WHERE len(p) >= 3
    AND regexp_full_match(trim(p[1]), '[+-]?\\d+') AND TRY_CAST(trim(p[1]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(p[2]), '[+-]?\\d+') AND TRY_CAST(trim(p[2]) AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(p[3]), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
),
split_rows AS (
  SELECT *, CASE WHEN CAST(('0x' || md5('42:' || userId || ':' || movieId)[1:8]) AS UBIGINT) % 100 < 80
                 THEN 'train' ELSE 'test' END AS part
  FROM complete
)"""

RATING_CSV_SCAN_SQL = RATING_FILES_CTE + """
SELECT file_name, line_no, userId, movieId, rating, "timestamp" FROM typed"""

RATING_UNTYPED_SQL = """
WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM rating_files WHERE line_no <> 1
), s AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM lines WHERE text <> '')
SELECT file_name, line_no, NULLIF(p[1], '') AS userId, NULLIF(p[2], '') AS movieId,
       NULLIF(p[3], '') AS rating, NULLIF(p[4], '') AS "timestamp"
FROM s WHERE len(p) = 4"""

RATING_DECODE_SQL = RATING_FILES_CTE + """
SELECT userId, movieId, rating, rated_at FROM live"""

FIRST_ROWS_SQL = RATING_FILES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY file_name NULLS FIRST, line_no NULLS FIRST,
         userId NULLS FIRST, movieId NULLS FIRST, rating NULLS FIRST, "timestamp" NULLS FIRST)
         AS INTEGER) AS position,
       file_name, line_no, userId, movieId, rating, "timestamp"
FROM typed
ORDER BY file_name NULLS FIRST, line_no NULLS FIRST, userId NULLS FIRST, movieId NULLS FIRST,
         rating NULLS FIRST, "timestamp" NULLS FIRST
LIMIT 10"""

RATINGS_SPLIT_SQL = RATING_FILES_CTE + """
SELECT userId, movieId, rating, part FROM split_rows"""

USERS_DISTINCT_SQL = RATING_FILES_CTE + """
SELECT DISTINCT userId FROM complete"""

CSV_EXPORT_SQL = RATING_FILES_CTE + """
SELECT userId, movieId, rating, "timestamp" FROM typed"""

WITH_TITLES_SQL = RATING_FILES_CTE + """
SELECT c.userId, c.movieId, c.rating, m.title, m.genres
FROM complete c LEFT JOIN movies m ON m.movie_id = c.movieId"""

RATING_GAPS_SQL = RATING_FILES_CTE + """
SELECT 'unrated' AS side, movie_id FROM movies
WHERE movie_id NOT IN (SELECT movieId FROM complete)
UNION ALL
SELECT DISTINCT 'unknown', CAST(movieId AS BIGINT) FROM complete
WHERE movieId NOT IN (SELECT movie_id FROM movies)"""

MOVIE_SUMMARY_SQL = RATING_FILES_CTE + """
SELECT m.movie_id, m.title, COUNT(*) AS n, COUNT(DISTINCT c.userId) AS n_users,
       AVG(c.rating) AS mean_rating
FROM complete c JOIN movies m ON m.movie_id = c.movieId
GROUP BY m.movie_id, m.title"""

UNION_ALL_SQL = RATING_FILES_CTE + """
SELECT userId, movieId, rating, 'file' AS source FROM complete
UNION ALL
SELECT userId, movieId, rating, 'stream' FROM live"""

TITLE_UPPER_SQL = """
SELECT movie_id, upper(title) AS title_upper FROM movies"""

RMSE_BASELINE_SQL = RATING_FILES_CTE + """,
train AS (SELECT * FROM split_rows WHERE part = 'train'),
test AS (SELECT * FROM split_rows WHERE part = 'test'),
means AS (SELECT movieId, AVG(rating) AS prediction FROM train GROUP BY movieId)
SELECT COUNT(*) AS n_scored, sqrt(AVG(power(CAST(t.rating AS DOUBLE) - m.prediction, 2))) AS rmse
FROM test t JOIN means m ON t.movieId = m.movieId
WHERE t.userId IN (SELECT userId FROM train)"""

ENCODE_LINES_SQL = RATING_FILES_CTE + """
SELECT userId || ':' || movieId || ':' || regexp_replace(CAST(rating AS VARCHAR), '[.]0$', '') AS line
FROM complete"""

RATED_TOGETHER_SQL = RATING_FILES_CTE + """,
raters AS (SELECT DISTINCT movieId, userId FROM complete),
sizes AS (SELECT movieId, COUNT(*) AS n FROM raters GROUP BY movieId),
common AS (
  SELECT a.movieId, b.movieId AS other, COUNT(*) AS n_common
  FROM raters a JOIN raters b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL
),
scored AS (
  SELECT c.movieId, other, n_common, n_common / (a.n + b.n - n_common) AS overlap
  FROM common c JOIN sizes a ON a.movieId = c.movieId JOIN sizes b ON b.movieId = c.other
)
SELECT movieId, CAST(rk AS INTEGER) AS rank, other AS other_movieId, n_common, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY overlap DESC, n_common DESC, other) AS rk FROM scored
) WHERE rk <= 10"""

GENRE_REPORT_SQL = RATING_FILES_CTE + """,
titled AS (
  SELECT userId, rating, TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1) AS INTEGER) AS year,
         CASE WHEN genres IS NULL THEN [NULL] ELSE list_distinct(string_split(genres, '|')) END AS genres
  FROM complete LEFT JOIN movies ON movieId = movie_id
),
by_genre AS (SELECT userId, rating, year, unnest(genres) AS genre FROM titled)
SELECT 'genre_year' AS level, genre, year, COUNT(*) AS n, COUNT(DISTINCT userId) AS n_users, AVG(rating) AS mean_rating
FROM by_genre GROUP BY genre, year
UNION ALL SELECT 'genre', genre, NULL, COUNT(*), COUNT(DISTINCT userId), AVG(rating) FROM by_genre GROUP BY genre
UNION ALL SELECT 'year', NULL, year, COUNT(*), COUNT(DISTINCT userId), AVG(rating) FROM titled GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, COUNT(*), COUNT(DISTINCT userId), AVG(rating) FROM titled HAVING COUNT(*) > 0"""
