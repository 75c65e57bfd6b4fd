"""Quality rules over whole texts: a table of thresholds turned into one projection."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "\x20\t\n\x0b\f\r"
#: A word belongs to a repeat where one of the windows of eight words holding it recurs.
WINDOW = 8
#: Texts below this many words, or with a larger percentage of repeated words, always fail.
MIN_WORDS = 20
REPEAT_PERCENT = 30

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = """
the of and to a in is that it for was on with be by as this are at from or not have
de la le et les des en un du une que pour est qui dans par sur pas au avec il elle ne
der die und den von zu das mit sich auf für ist nicht im dem ein eine als er sie
el y los se del las por no con su una para es al lo como más
""".split()


class Rule(NamedTuple):
    """A text fails when its ``measure`` lies below ``least`` or above ``most``; None is no limit."""
    measure: str
    least: float | None
    most: float | None


RULES = [
    Rule("chars_per_word", 2, 12),
    Rule("symbols_per_word", None, 0.1),
    Rule("capitals_per_char", None, 0.3),
    Rule("stop_words_per_word", 0.02, None),
    Rule("repeated_lines_per_line", None, 0.3),
    Rule("ellipsis_lines_per_line", None, 0.3),
    Rule("bullet_lines_per_line", None, 0.9),
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs of characters other than space and 0x09 to 0x0D, which are the white space of ``\\s``."""
    bare = F.trim(text, F.lit(SPACE))
    return F.when(bare != "", F.split(bare, r"\s+")).otherwise(F.array().cast("array<string>"))


def _repeated_words(words: Column) -> Column:
    """The number of words inside windows that occur at two places or more.

    Hashes of windows are sorted with their places, which puts equal windows side by side.
    Every such place covers a full window, less what the next one covers as well.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        recur = lambda a: F.filter(a, lambda w, i: (
            w["h"].eqNullSafe(F.get(a, i - 1)["h"]) | w["h"].eqNullSafe(F.get(a, i + 1)["h"])))
        starts = F.sort_array(F.transform(_once(placed, recur), lambda w: w["i"]))
        return _once(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    def joined(hashes: Column, step: int) -> Column:
        """Each hash together with the one ``step`` places on; doubles the words it stands for."""
        return _once(hashes, lambda h: F.zip_with(
            h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    pairs = joined(words, 1)
    windows = F.slice(joined(joined(pairs, 2), 4), 1, F.size(words) - WINDOW + 1)
    recurs = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    return F.when(F.size(words) > WINDOW, _once(windows, recurs)).otherwise(0)


def _measures(text: Column, stop_words: Iterable[str]) -> Column:
    """Counts over one text, as a struct."""
    stop = list(stop_words)

    def count(items: Column, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, test)).cast("long")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            count(words, lambda w: F.lower(w).isin(stop)).alias("n_stop_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            count(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")).alias("n_ellipsis_lines"),
            count(lines, lambda x: F.substring(F.ltrim(x), 1, 1).isin("-", "*", "•", "‣", "◦")).alias("n_bullet_lines"))

    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACE)) != "")
    return F.struct(_once(_words(text), of_words).alias("w"), _once(lines, of_lines).alias("l"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


#: How each measure a rule may name follows from the counts.
RATIOS = {
    "words": ("n_words", None),
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "repeated_words_per_word": ("n_repeat_words", "n_words"),
    "repeated_lines_per_line": ("n_dup_lines", "n_lines"),
    "ellipsis_lines_per_line": ("n_ellipsis_lines", "n_lines"),
    "bullet_lines_per_line": ("n_bullet_lines", "n_lines"),
}


def failed_rules(rules: Iterable[Rule]) -> Column:
    """The names of the rules a row of counts breaks, as one expression over its columns.

    A ratio whose divisor is 0 breaks no rule.
    """
    broken = []
    for measure, least, most in rules:
        over, under = RATIOS[measure]
        value = F.try_divide(F.col(over), F.col(under)) if under else F.col(over)
        outside = [value < least] if least is not None else []
        outside += [value > most] if most is not None else []
        broken += [F.when(test, F.lit(measure)) for test in outside]
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_rules(docs: DataFrame, id_col: str, text_col: str, rules: Iterable[Rule] = RULES,
                stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Measure every text and judge it by a table of thresholds.

    Returns one row per input row: ``id``, the counts, ``base_failed`` (too short, or made of
    repeats), ``failed_rules`` and ``kept``. Null, empty and blank texts have no words and
    fail. Repeated rows are judged alike, very long texts whole; other columns of ``docs``
    are ignored. Everything is computed in the scan's own stage, without a shuffle.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # exploded, so that a caller's filter on a result does not measure the text once more
    counts = docs.select(F.col(f"`{id_col}`").alias("id"),
                         F.explode(F.array(_measures(text, stop_words))).alias("m")).select(
        "id", "m.w.*", "m.l.*", "m.n_symbols", "m.n_capitals")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return (counts.select("*", base.alias("base_failed"), failed_rules(rules).alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table measured and judged by the default rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_rules(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
