"""File sources and user hooks on small files and tables built by the tests."""

import os

from pyspark.sql import functions as F

from feedlens.functions import extend
from feedlens.operators import vocab
from feedlens.sources import files


def write(path, text, newline=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)


def test_documents_from_a_folder_become_corpus_lines(spark, scratch):
    write(f"{scratch}/tales/one.txt", "\ufeff\r\nFirst line\r\nsecond\n")
    write(f"{scratch}/tales/two.txt", "")
    docs = files.documents(spark, f"{scratch}/tales")
    assert {r.corpus for r in docs.collect()} == {"tales"}
    lines = vocab.corpus_lines(docs).collect()
    # the empty file gives no document at all
    assert sorted(r.line for r in lines) == ["", "First line\r", "second", "\ufeff\r"]
    assert files.scan_text(spark, f"{scratch}/tales/one.txt").count() == 3


def test_rating_files_and_header_csv(spark, scratch):
    write(f"{scratch}/r/a.csv", "userId,movieId,rating,timestamp\r\n1,2,3.5,9\r\nx,2,3,9\r\n"
                                "1,2\r\n\r\n1,,3,9\r\n")
    good, bad = files.rating_csv_files(spark, f"{scratch}/r")
    assert sorted(((r.userId, r.movieId, r.rating) for r in good.collect()), key=str) == [
        (1, 2, 3.5), (1, None, 3.0)]
    assert bad.count() == 2
    assert good.select("rating").count() == 2
    table = files.csv_with_header(spark, f"{scratch}/r")
    assert table.columns == ["userId", "movieId", "rating", "timestamp"]


def test_scalar_hooks(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n long")
    square = extend.scalar(lambda c: c * c)
    assert [r.s for r in df.select(square(F.col("n")).alias("s")).collect()] == [1, 4, 9]
    vec = extend.scalar(lambda s: s * 10, "long")
    assert [r.s for r in df.select(vec(F.col("n")).alias("s")).orderBy("s").collect()] == [
        10, 20, 30]


def test_flat_map_and_reducers(spark):
    df = spark.createDataFrame([("a b c",), ("d",)], "line string").repartition(2)
    words = extend.flat_map(
        df, lambda pdf: pdf.assign(word=pdf.line.str.split(" ")).explode("word")[["word"]],
        "word string")
    assert sorted(r.word for r in words.collect()) == ["a", "b", "c", "d"]
    pairs = spark.createDataFrame([("x", 1), ("y", 2), ("x", 3), ("x", 4)] * 5,
                                  "k string, v long").repartition(3)
    sums = {r.k: r.v for r in extend.reduce_by_key(pairs, "k", "v", lambda a, b: a + b,
                                                   "long").collect()}
    assert sums == {"x": 40, "y": 10}
    total = extend.reduce_by_key(pairs, None, "v", max, "long").collect()
    assert [r.v for r in total] == [4]
    words = spark.createDataFrame([("w1",), ("w2",), ("w3",)], "w string").coalesce(1)
    joined = extend.reduce_by_key(words, None, "w", lambda a, b: a + "," + b, "string")
    assert joined.first().w == "w1,w2,w3"


def test_reduce_by_key_folds_in_small_batches_with_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(extend, "PARTIAL_KEYS", 2)
    keys = ["hot"] * 40 + ["a", "b", None, "c", None] + ["hot"] * 15
    pairs = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v long") \
        .repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r.k: r.v for r in extend.reduce_by_key(pairs, "k", "v", lambda a, b: a + b,
                                                      "long").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for i, k in enumerate(keys):
        want[k] = want.get(k, 0) + i
    assert got == want
