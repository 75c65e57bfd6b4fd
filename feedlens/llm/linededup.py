"""Removal of passages that repeat across documents, by windows of whole lines."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.store import stored

#: A text is cut after every newline and every sentence end, so a passage set inside
#: a longer paragraph still consists of whole lines. Blank lines belong to the line before.
#: The first condition only passes over most characters sooner.
LINE_ENDS = r"(?<=[\n ])(?:(?<=\n)|(?<=[.!?][ ]))(?![^\S\n]*+(?:\n|\z))"
SPACE = " \t\n\x0b\f\r"
#: Repeated runs of fewer words are common phrases rather than passages.
MIN_WORDS = 10
#: Windows are held as numbers: the first line times this, plus the number of lines.
ROOM = 16


def _lines(text: Column) -> Column:
    return F.split(text, LINE_ENDS)


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(SPACE))


def _words(line: Column) -> Column:
    """The number of words in a line; any number from ``MIN_WORDS`` on counts as that."""
    return (F.when(line.rlike(rf"^\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S"), MIN_WORDS)
            .otherwise(F.regexp_count(line, F.lit(r"\S+"))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """The array that ``use`` makes of a value, which is computed once however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column) -> Column:
    """The shortest runs of lines with ``MIN_WORDS`` words from each line on, and up to each line.

    They depend on no line outside themselves, so a passage has the same windows in every
    text. Those from a line on cover its beginning, those up to a line its end: together
    they cover every line of a passage that has enough words.
    """
    def reach(i: Column, step: int) -> Column:
        # only a text's first line can be blank, hence one line more than words
        sums = list(accumulate(F.get(words, i + step * many) for many in range(MIN_WORDS + 1)))

        def least(found: Any, lengths: range) -> Column:
            for many in lengths:
                found = found.when(sums[many - 1] >= MIN_WORDS, many)
            return found

        # lists of single words are common: theirs are found without trying every length
        long = least(F, range(MIN_WORDS, MIN_WORDS + 2))
        return least(least(F, range(1, 4)).when(sums[MIN_WORDS - 2] < MIN_WORDS, long), range(4, MIN_WORDS + 2))

    ahead = F.transform(words, lambda _, i: i * ROOM + reach(i, 1))
    # a line with enough words is its own window both ways
    back = F.transform(words, lambda n, i: F.when(n < MIN_WORDS, (i + 1) * ROOM - (ROOM - 1) * reach(i, -1)))
    return F.array_compact(F.array_union(ahead, back))


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Take out every run of whole lines, of ten words or more, that an earlier place already has.

    Returns one row per input row: ``record``, the whole input row as it was, ``text``,
    its text without the passages, and ``removed_lines``, how many lines went. The first
    occurrence of a passage stays: that of the least id (null first), then of the least
    place in the text. White space around lines does not tell passages apart. Null and
    empty texts are returned as they are. Rows with the same id and text count as one
    document and get the same text. Passages are found by their hash but removed only
    where their text is equal.
    """
    text = F.col(text_col)
    own = [F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("key")]
    texts = docs.select(*own, text.alias("text"))
    lines = F.transform(_lines(F.col("text")), lambda x: F.struct(
        F.xxhash64(_bare(x)).alias("hash"), _words(x).alias("words")))
    hashed = _with(lines, lambda at: _with(at["hash"], lambda hashes: _with(at["words"], lambda words: F.transform(
        _windows(words), lambda w: F.struct(w.alias("window"), F.xxhash64(
            F.slice(hashes, F.shiftright(w, 4) + 1, w % ROOM)).alias("chunk"))))))
    # each step is stored before the next begins, so that only one step's shuffles are on disk
    chunks = stored(texts.where("text <> ''").select("key", F.explode(hashed).alias("c"))
                    .select("key", "c.*"), "chunks", "zstd")
    # stored, so that the join can split the rows of a very common chunk over tasks
    repeated = stored(chunks.groupBy("chunk").count().where("count > 1").select("chunk"), "repeated")
    places = stored(chunks.join(repeated.hint("shuffle_hash"), "chunk").groupBy("key")
                    .agg(F.collect_set("window").alias("windows")), "places", "zstd")
    spelled = stored(
        texts.join(places, "key")
        .select("id", "key", F.transform(_lines(F.col("text")), _bare).alias("lines"), "windows")
        .select("id", "key", F.explode(F.transform("windows", lambda w: F.struct(
            F.shiftright(w, 4).alias("start"), (F.shiftright(w, 4) + w % ROOM).alias("stop"),
            F.array_join(F.slice("lines", F.shiftright(w, 4) + 1, w % ROOM), "\n").alias("passage"))))
            .alias("c")).select("id", "key", "c.*"), "passages", "zstd")
    # grouped by the text itself: equal hashes alone remove nothing
    place = F.struct("id", "key", "start", "stop")
    first = (spelled.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(~F.col("first").eqNullSafe(F.col("last"))).select("passage", "first"))
    # a passage that overlaps its own first occurrence goes only from the end of that on
    same = F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.key") == F.col("key"))
    start = F.when(same, F.greatest("start", "first.stop")).otherwise(F.col("start"))
    later = stored(spelled.join(first.hint("shuffle_hash"), "passage").where(~place.eqNullSafe(F.col("first")))
                   .groupBy("id", "key")
                   .agg(F.array_distinct(F.flatten(F.collect_set(F.when(start < F.col("stop"), F.sequence(
                       start, F.col("stop") - 1))))).alias("gone"))
                   .select(F.col("id").alias("at_id"), F.col("key").alias("at_key"), "gone"), "gone", "zstd")
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"), *own)
    text = F.col(f"record.`{text_col}`")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    done = (source.join(later, source["id"].eqNullSafe(later["at_id"])
                        & (source["key"] == later["at_key"]), "left")
            .select("record", "id", "gone", F.when(F.size("gone") > 0, _lines(text)).alias("lines"))
            .select("record", "id",
                    F.when(F.col("lines").isNull(), text)
                    .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "")).alias("text"),
                    F.when(F.col("lines").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines")))
    # exploded, so that a caller's filter on a result does not cut each text anew for every line of it
    return done.select(F.explode(F.array(F.struct("*"))).alias("row")).select("row.*")


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages repeated from earlier documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "text", "removed_lines")
