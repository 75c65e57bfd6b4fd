"""Quality rules, fill-in-the-middle texts and lexical search against plain recounts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import infill, quality, search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc long, text string, id string, score string"


def odd_texts():
    """Made-up texts: null, blank, repeated, full of symbols, of one word, and very long."""
    rng = random.Random(5)
    words = "the old house by the sea was sold und die Größe de la mer 日本 é a b x1 # | $9".split(" ")
    texts = [None, "", " \n\t\x0b", "one", "<P>", "a<S>b", "x" * 50_000, " ".join(["again"] * 9),
             "same line\nsame line\n \nSame line\nsame line", "😀1a  b\r\nc", "TheTHE the-The_the"]
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", ", ", "  "]) for _ in range(rng.randint(1, 90)))
        texts += [text] if i % 3 else [text, text, text + text[:200]]
    return texts + [" ".join(rng.choice(words) for _ in range(60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    # the names of two further columns clash with those of results
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(odd_texts())], SCHEMA)


def recounted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_of_texts_equal_a_plain_recount(docs):
    got = {r.id: r for r in quality.apply_rules(docs, "doc", "text").collect()}
    for i, text in enumerate(odd_texts()):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == recounted(text)
        assert r.kept == (not r.base_failed and not r.failed_rules)


def test_rules_are_a_table(spark):
    good = "The house by the sea was sold to the man who had come from the town, and it is his now. " * 2
    rows = [(1, good), (2, good.replace(" ", " # ")), (3, good.upper()),
            (4, " ".join(f"qx{i}v" for i in range(40))), (5, "\n".join(f"- {i} the word{i}" for i in range(30)))]
    texts = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: r.failed_rules for r in quality.apply_rules(texts, "id", "text").collect()}
    assert got == {1: [], 2: ["symbols_per_word"], 3: ["capitals_per_char"], 4: ["stop_words_per_word"],
                   5: ["bullet_lines_per_line"]}
    own = quality.apply_rules(texts, "id", "text", [quality.Rule("words", 41, 100)]).where("size(failed_rules) > 0")
    assert {r.id: r.failed_rules for r in own.collect()} == {4: ["words"], 5: ["words"]}
    assert quality.apply_rules(texts.limit(0), "id", "text").count() == 0


def test_texts_are_measured_in_one_stage_without_functions_of_our_own(docs):
    plan = quality.apply_rules(docs, "doc", "text").where("kept")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_boundary_sets_select_like_a_list():
    rng = random.Random(1)
    for size, span in [(1, 9), (50, 200_000), (5_000, 60_000), (40_000, 200_000), (150_000, 200_000)]:
        for positions in (np.array(sorted(rng.sample(range(span), size))), np.arange(7, 7 + size)):
            found = infill.BoundarySet(positions)
            assert len(found) == size
            ranks = {0, size - 1, *(rng.randrange(size) for _ in range(300))}
            assert all(found.select(rank) == positions[rank] for rank in ranks)
    kinds = {type(c) for s in (np.arange(9), np.arange(0, 900, 3), np.arange(0, 60_000, 3)) for c in infill.BoundarySet(s).chunks}
    assert kinds == {infill.RunChunk, infill.ArrayChunk, infill.BitmapChunk}


def rearranged(i, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[j:j + 8], 16) for j in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(docs):
    done = infill.fill_in_middle(docs, "doc", "text")
    got = {r.id: r for r in done.select("*", infill.restored(done.form, done.output).alias("back")).collect()}
    for i, text in enumerate(odd_texts()):
        assert tuple(got[i])[1:] == (*rearranged(i, text), text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0), "doc", "text").count() == 0


def ranked(texts, queries, k):
    rows = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in texts]
    rows = [(i, c, sum(c.values())) for i, c in rows if c]
    total, held = sum(n for *_, n in rows), Counter(term for _, c, _ in rows for term in c)
    for query, text in queries:
        scores = []
        for i, c, n in rows:
            norm = 50 + 50 * n * len(rows) // total
            score = sum(math.floor(1000 * math.log((2 * len(rows) + 2) / (2 * held[term] + 1)))
                        * (10 ** 9 * c[term] // (1000 * c[term] + 20 * norm))
                        for term in set(TERM.findall((text or "").translate(LOWER))) if term in c)
            scores += [(-score, i)] if score > 0 else []
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_search_ranks_like_scoring_every_text(spark, docs):
    asked = [(1, "The old House, sold!"), (2, None), (3, "..."), (4, "日本 größe x1 9 nowhere"), (4, "again"), (4, "again"),
             (None, "sea mer")]
    queries = spark.createDataFrame([(*q, 0) for q in asked], "item long, text string, doc long")
    want = sorted(ranked(enumerate(odd_texts()), dict.fromkeys(asked), 7), key=str)
    for parts in (1, 5):
        got = search.search(docs.repartition(parts), "doc", "text", queries, "item", "text", 7)
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert search.search(docs.limit(0), "doc", "text", queries, "item", "text").count() == 0
    assert search.search(docs, "doc", "text", queries.limit(0), "item", "text").count() == 0


def test_search_in_blocks_of_queries(spark, monkeypatch):
    rng = random.Random(8)
    themes = [[f"t{i}w{j}" for j in range(30)] for i in range(12)]
    texts = [(i, " ".join(rng.choice(themes[i % 12] if rng.random() < 0.8 else rng.choice(themes)) for _ in range(40)))
             for i in range(3_000)]
    queries = [(i, " ".join(rng.sample(themes[i], 12))) for i in range(12)]
    docs = spark.createDataFrame(texts, "id long, text string").coalesce(1)
    monkeypatch.setattr(search, "QUERY_TERMS", 50)
    got = search.search(docs, "id", "text", spark.createDataFrame(queries, "id long, text string"), "id", "text", 10)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(texts, queries, 10))


@pytest.mark.parametrize("block", [4, 64])
def test_skipped_blocks_hold_no_better_text(monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    rng = np.random.default_rng(3)
    theme = rng.integers(0, 5, 900)
    table = (rng.integers(1, 900, (900, 40)) * (rng.random((900, 40)) < np.where(
        np.arange(40) % 5 == theme[:, None], 0.7, 0.05))).astype(np.float32)
    weights = rng.integers(1, 50, (40, 6)) * (np.arange(40)[:, None] % 5 == np.arange(6) % 5) * 1.0
    scores = table @ weights
    least = np.sort(scores, axis=0)[-10]
    possible = search.candidates(table, weights, least)
    assert possible[scores >= least].all()
    assert possible.mean() < 0.6
