"""Benchmark questions found in documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.store import stored

#: Words per window, and the share of a question's windows a document must hold.
WIDTH, PERCENT = 5, 75
#: Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds "
         "days weeks months years km/h mph m/s % percent dollars euros pounds cents usd eur gbp")
#: Words that often begin a sentence and are no names.
OPENERS = ("The An In On At If How What When Where Which Who Why It He She They We You Each Every There This That "
           "These Those For From After Before And But So Then Is Are Was Were Do Does Did Find Der Die Das Wie Was Wenn "
           "Le La Les Un Une Si El Los Las En De")
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
_SPACE = r"[\x20\x09-\x0D]"


def template_words(text: Column) -> Column:
    """The words of a text in lower case, with typed placeholders for what may vary.

    Words of digits become numbers, a known unit after a number becomes a unit, and a
    capitalised word becomes a name, at the start of a sentence too unless sentences often
    begin with it. Every word stays one word.
    """
    openers = "|".join(OPENERS.split())
    units = "|".join(sorted(UNITS.split(), key=len, reverse=True))
    text = F.regexp_replace(
        text, rf"(?<![^\x20\x09-\x0D])[(\[$€£+-]*\d[\d.,:/]*[)\].,;:!?]*(?![^\x20\x09-\x0D])", NUMBER)
    text = F.regexp_replace(
        text, rf"(?<={NUMBER}[\x20\x09-\x0D])(?:{units})[.,;:!?)]*(?![^\x20\x09-\x0D])", UNIT)
    # looks back only once it has met a capital, which few characters are
    word = r"[\p{L}'-]"
    text = F.regexp_replace(text, (
        r"\p{Lu}(?<![^\x20\x09-\x0D].)"
        rf"(?:(?<=[\p{{L}}\d,;>]\x20.)|(?<!(?=(?:{openers})(?!{word})).))\p{{Ll}}{word}*"), NAME)
    return _words(F.lower(text))


def _words(text: Column) -> Column:
    return F.split(F.regexp_replace(text, rf"^{_SPACE}+|{_SPACE}+$", ""), f"{_SPACE}+")


def _windows(words: Column) -> Column:
    """Hashes of the word windows; a shorter text is one window."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0))),
        lambda i: F.xxhash64(F.slice(words, i + 1, WIDTH)))


def _placeholder(word: Column) -> Column:
    return F.substring(word, 1, 1).isin("<") & (
        word.startswith(NUMBER) | word.startswith(NAME) | word.startswith(UNIT))


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str, text_col: str,
                      item_col: str, item_text_col: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other values.

    Returns one row per document and question found: ``id``, ``text_key`` (a hash of
    the text, which tells apart rows that repeat an id), ``item``, ``windows`` (the
    question's distinct five-word windows), ``matched`` (those the document holds, 75 %
    or more) and ``changed`` (how many numbers, names or units differ). A changed value
    must be changed the same way wherever a matched window has it; otherwise the
    match is an accident of placeholders and is left out. Null and blank texts match
    nothing; equal rows give one result. A question shorter than a window matches a
    document of just its words.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"),
                         F.col(item_text_col).alias("item_text"))
    items = items.where(F.col("item_text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    known = (items.withColumn("words", template_words(F.col("item_text")))
             .select("item", F.xxhash64("item_text").alias("item_key"), "words",
                     F.posexplode(_windows(F.col("words"))).alias("item_at", "window"))
             # a window that is all placeholders tells nothing
             .where(F.exists(F.slice("words", F.col("item_at") + 1, WIDTH),
                             lambda w: ~_placeholder(w)))
             .select("item", "item_key", "item_at", "window"))
    total = known.groupBy("item", "item_key").agg(F.countDistinct("window").alias("windows"))
    text = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("text_key"))
    spread = (text.where("text <> ''")
              .select("id", "text_key", template_words(F.col("text")).alias("words"))
              .select("id", "text_key", F.posexplode(_windows(F.col("words"))).alias("at", "window")))
    shifts = (spread.join(known, "window")
              .groupBy("id", "text_key", "item", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set(F.struct("item_at", "window")).alias("found")))
    matches = stored(
        shifts.groupBy("id", "text_key", "item", "item_key")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found.window")))).alias("matched"),
             F.max(F.struct(F.size("found"), "shift"))["shift"].alias("shift"),
             F.collect_list(F.struct("shift", F.col("found.item_at").alias("at"))).alias("runs"))
        .join(total, ["item", "item_key"]).where(100 * F.col("matched") >= PERCENT * F.col("windows")),
        "benchmark-matches")

    # the values that stand at the question's placeholders, in the question and in the document
    asked = items.select("item", F.xxhash64("item_text").alias("item_key"),
                         _words(F.col("item_text")).alias("asked"),
                         template_words(F.col("item_text")).alias("template"))
    held = matches.select("id", "text_key").distinct()
    bodies = (text.join(held, text["id"].eqNullSafe(held["id"]) & (text["text_key"] == held["text_key"]),
                        "left_semi").dropDuplicates(["id", "text_key"])
              .select(F.col("id").alias("at_id"), F.col("text_key").alias("at_key"),
                      _words(F.col("text")).alias("said")))
    def bare(word: Column) -> Column:
        return F.regexp_replace(word, r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")

    # words put in or left out move what follows, so each slot is read at the shift of a matched
    # window over it: the one nearest to the main shift, as another copy's is a question away
    def shift_at(i: Column) -> Column:
        over = F.filter("runs", lambda r: (F.abs(r["shift"] - F.col("shift")) < F.size("template")) & F.exists(
            r["at"], lambda at: (at <= i) & (at > i - WIDTH)))
        return F.array_min(F.transform(over, lambda r: F.struct(
            F.abs(r["shift"] - F.col("shift")).alias("far"), r["shift"].alias("shift"))))

    placed = F.filter(F.transform("template", lambda w, i: F.when(_placeholder(w), F.struct(
        i.alias("i"), shift_at(i).alias("to")))), lambda s: s["to"].isNotNull())
    # a word of the document stands for one slot only, that of the nearest shift
    own = F.filter("placed", lambda s: ~F.exists("placed", lambda t: (
        t["i"] + t["to"]["shift"] == s["i"] + s["to"]["shift"]) & (t["to"]["far"] < s["to"]["far"])))
    slots = F.transform(own, lambda s: F.struct(
        bare(F.get("asked", s["i"])).alias("a"), bare(F.get("said", s["i"] + s["to"]["shift"])).alias("b")))
    pairs = F.array_distinct(slots)
    return (matches.join(bodies, matches["id"].eqNullSafe(bodies["at_id"])
                         & (matches["text_key"] == bodies["at_key"]))
            .join(asked, ["item", "item_key"]).withColumn("placed", placed)
            .select("id", "text_key", "item", "windows", "matched", pairs.alias("pairs"))
            .where(F.size("pairs") == F.size(F.array_distinct("pairs.a")))
            .select("id", "text_key", "item", "windows", "matched",
                    F.size(F.filter("pairs", lambda s: ~s["a"].eqNullSafe(s["b"]))).alias("changed"))
            .distinct())


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``documents`` that hold a question of ``benchmark``, with the question's id."""
    return benchmark_matches(
        spark.read.parquet(f"{folder}/documents.parquet"),
        spark.read.parquet(f"{folder}/benchmark.parquet"), "doc_id", "text", "item_id", "text",
    ).select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "windows", "matched", "changed")
