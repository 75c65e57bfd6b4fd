"""Log probabilities of texts under a causal attention model and corpus-wide word counts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm import attention as model
from feedlens.llm.arrowtext import Words, slices
from feedlens.llm.bpe import SPLIT, read_ranks
from feedlens.llm.store import shuffles_removed, stored
from feedlens.llm.toxicity import in_fold

#: Text bytes of a shard, the unit in which documents meet the counts of their words.
SHARD_BYTES = 4 << 20
#: A group of about so many windows is one learner, and the learners' weights are averaged.
LEARNER_WINDOWS = 60_000
#: Windows of a training step. Every learner goes over its windows once, however many there are.
BATCH = 64
#: Ways to mix a word's chances: the weight of what followed the same word before in the text,
#: then, of what that leaves, the weights of the word's share of the corpus and of the text so
#: far; its spelling has the rest. A text's chance is the mean over all ways.
MIXES = ((0.02, 0.6, 0.3), (0.02, 0.5, 0.1), (0.02, 0.7, 0.02), (0.02, 0.3, 0.05), (0.02, 0.05, 0.02),
         (0.3, 0.6, 0.1), (0.3, 0.7, 0.02), (0.9, 0.5, 0.1))
#: Weight of subword pairs against attention within the spelling.
PAIRED = 0.6
STEP = model.CONTEXT // 2
#: Words whose subwords a Python worker remembers before it forgets them all.
KNOWN_WORDS = 200_000


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


@cache
def _after_space(path: str) -> np.ndarray:
    """Of each subword id, whether the subword begins with a space."""
    ranks = read_ranks(path)
    found = np.zeros(max(ranks.values()) + 1, dtype=bool)
    found[[rank for subword, rank in ranks.items() if subword[:1] == b" "]] = True
    return found


class _Known:
    """Words by their hash, ascending, with the place and number of their subwords in ``flat``."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.word = np.zeros(0, dtype=np.uint64)
        self.at = self.size = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.int32)

    def has(self, word: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.word, word)
        return np.append(self.word, np.uint64(0))[place] == word if len(self.word) else np.zeros(len(word), bool)

    def add(self, word: np.ndarray, ids: np.ndarray, size: np.ndarray) -> None:
        both = np.concatenate([self.word, word])
        order = np.argsort(both, kind="stable")
        self.word = both[order]
        self.at = np.concatenate([self.at, len(self.flat) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])


@cache
def _known_words(path: str) -> _Known:
    """The subwords of words met before, kept by a Python worker from task to task."""
    return _Known()


def _encoded(words: Words, path: str, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of the chosen words, encoded in one call, and how many each has."""
    encode = _encoding(path).encode_ordinary
    size = words.end[chosen] - words.start[chosen] + 1
    at = np.cumsum(size) - size
    line = words.low[np.arange(size.sum()) + np.repeat(words.start[chosen] - 1 - at, size)]
    line[at] = 32
    ids = np.array(encode(line.tobytes().decode("utf-8", "replace")), dtype=np.int64)
    first = np.flatnonzero(_after_space(path)[ids])
    if len(first) == len(chosen):
        return ids, np.diff(np.append(first, len(ids)))
    # White space of other scripts at the edge of a word may have been joined with the space between words.
    found = [encode(" " + words.text(i)) for i in chosen.tolist()]
    return np.array(list(chain.from_iterable(found)), dtype=np.int64), np.array(list(map(len, found)))


def _subwords(words: Words, path: str, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of the chosen words one after another, and how many each has."""
    known, every = _known_words(path), words.hash[chosen]
    if len(known.word) > KNOWN_WORDS:
        known.forget()
    order = np.argsort(every)
    ordered = every[order]
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(every)])
    word = ordered[at]
    new = np.flatnonzero(~known.has(word))
    if len(new):
        known.add(word[new], *_encoded(words, path, chosen[order[at[new]]]))
    place = np.empty(len(every), dtype=np.int64)
    place[order] = np.repeat(np.searchsorted(known.word, word), np.diff(np.append(at, len(every))))
    sizes = known.size[place]
    start = known.at[place] - (np.cumsum(sizes) - sizes)
    return known.flat[np.arange(sizes.sum()) + np.repeat(start, sizes)].astype(np.int64), sizes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: every word, and its uses in texts to learn from. Word 0 is the end of a text."""
    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES):
            words = Words(part.column("text"))
            shard = part.column("shard").to_numpy()
            learn = ~part.column("held_out").to_numpy(zero_copy_only=False)
            word = np.concatenate([words.hash.view(np.int64), np.zeros(part.num_rows, np.int64)])
            row = np.concatenate([words.row, np.arange(part.num_rows)])
            order = np.lexsort((word, shard[row]))
            word, of, uses = word[order], shard[row][order], learn[row][order].astype(np.int64)
            at = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (of[1:] != of[:-1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(of[at]), pa.array(word[at]), pa.array(np.add.reduceat(uses, at))],
                ["shard", "word", "uses"])


def _lessons(path: str, end: int):
    """All subwords of the texts in windows, each of which begins with the last one of the window before.

    Room after the last text is -1, which as an index means the end of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.CONTEXT + 1
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                ids, sizes = _subwords(words, path, np.arange(len(words.hash)))
                ids = np.insert(ids, np.append(0, np.cumsum(sizes))[np.cumsum(words.count)], end)
                many = -(-len(ids) // model.CONTEXT)
                line = np.full(many * model.CONTEXT + 1, -1, dtype=np.int32)
                line[0], line[1:len(ids) + 1] = end, ids
                windows = np.lib.stride_tricks.sliding_window_view(line, width)[::model.CONTEXT]
                rows = pa.ListArray.from_arrays(pa.array(np.arange(0, many * width + 1, width, dtype=np.int32)),
                                                pa.array(windows.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(many)), rows], ["place", "window"])
    return run


def _windows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), model.CONTEXT + 1)


def _counts(size: int, key):
    """How often each key below ``size`` occurs; ``key`` gives one for every subword after a window's first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            windows = _windows(batch.column("window"))
            total += np.bincount(key(windows)[windows[:, 1:] >= 0], minlength=size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])
    return run


def _counted(lessons: DataFrame, size: int, key) -> np.ndarray:
    with shuffles_removed(lessons.sparkSession):
        found = (lessons.select("window").mapInArrow(_counts(size, key), "at long, value long")
                 .groupBy("at").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size)
    total[found["at"]] = found["value"]
    return total


def _learn(table: np.ndarray, start: np.ndarray):
    def run(rows: pa.Table) -> pa.Table:
        windows = table[_windows(rows.column("window").combine_chunks())]
        flat, _ = model.train(start, windows, BATCH)
        return pa.table({"at": np.arange(len(flat)), "value": flat.astype(np.float64)})
    return run


def fit_model(texts: DataFrame, path: str) -> dict[str, np.ndarray]:
    """Train on all ``texts``; learners run in parallel and are averaged.

    The result has a fixed size. Besides the attention weights it holds how often each
    subword follows each other one, and the chances of the subwords without own weights.
    """
    size = len(read_ranks(path)) + 1
    lessons = stored(texts.select("text").mapInArrow(_lessons(path, size - 1), "place long, window array<int>"), "lessons")
    uses = 1 + _counted(lessons, size, lambda windows: windows[:, 1:])
    table = np.full(size, model.ROWS - 1)
    table[np.argsort(-uses, kind="stable")[:model.ROWS - 1]] = np.arange(model.ROWS - 1)
    rest = table == model.ROWS - 1
    start = model.pack(model.new_weights())
    pairs = _counted(lessons, model.ROWS ** 2, lambda windows: (
        table[windows[:, :-1]] * model.ROWS + table[windows[:, 1:]]))
    flat = start.astype(np.float64)
    learners = -(-lessons.count() // LEARNER_WINDOWS)
    if learners:
        # the place deals copies of a text to different learners
        with shuffles_removed(lessons.sparkSession):
            learned = (lessons.withColumn("learner", F.pmod(F.xxhash64("place", "window"), F.lit(learners)))
                       .groupBy("learner").applyInArrow(_learn(table, start), "at long, value double")
                       .groupBy("at").agg(F.avg("value").alias("mean")).toPandas())
        flat[learned["at"]] = learned["mean"]
    pairs = pairs.reshape(model.ROWS, -1)
    alone = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * model.ROWS)
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    pairs = (pairs + kinds * alone) / (pairs.sum(axis=1, keepdims=True) + kinds)
    return {"flat": flat.astype(np.float32), "pairs": pairs.astype(np.float32), "table": table,
            "rest": np.where(rest, np.log10(uses / uses[rest].sum()), 0).astype(np.float32)}


def spelled(fitted: dict[str, np.ndarray], ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log10 chances of subwords, each given those before it in its text.

    ``sizes`` holds each text's number of ids. Windows overlap by half: the first half is
    context, the second half is scored, so every subword is scored once.
    """
    weights = model.with_shares(model.unpack(fitted["flat"]))
    end = len(fitted["table"]) - 1
    steps = -(-sizes // STEP)
    room = steps * STEP + model.CONTEXT
    at = np.cumsum(room) - room
    place = np.arange(len(ids)) + np.repeat(at + model.CONTEXT - (np.cumsum(sizes) - sizes), sizes)
    line = np.full(int(room.sum()) + 1, fitted["table"][end])
    line[place] = fitted["table"][ids]
    start = np.repeat(at + STEP - 1 - (np.cumsum(steps) - steps) * STEP, steps) + np.arange(steps.sum()) * STEP
    chance = np.zeros(len(line), dtype=np.float32)
    view = np.lib.stride_tricks.sliding_window_view(line, model.CONTEXT + 1)
    for i in range(0, len(start), 128):
        own = start[i:i + 128]
        windows = view[own]
        mixed = (1 - PAIRED) * model.token_chances(weights, windows, STEP)
        mixed += PAIRED * fitted["pairs"][windows[:, STEP:-1], windows[:, STEP + 1:]]
        chance[own[:, None] + np.arange(STEP + 1, model.CONTEXT + 1)] = mixed
    return np.log10(chance[place]) + fitted["rest"][ids]


def _earlier(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How many places before each one have the same key in the same text."""
    both = key + row * np.int64(0x9E3779B97F4A7C1)
    order = np.argsort(both, kind="stable")
    at = np.flatnonzero(np.append(True, both[order][1:] != both[order][:-1]))
    before = np.empty(len(order))
    before[order] = np.arange(len(order)) - np.repeat(at, np.diff(np.append(at, len(order))))
    return before


def _mixed(share: np.ndarray, token: np.ndarray, spelling: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Log10 chances of texts of ``many`` tokens each, from each token's share of the corpus and spelling."""
    at, row = np.cumsum(many) - many, np.repeat(np.arange(len(many)), many)
    place = np.arange(len(row)) - at[row]
    before = _earlier(row, token)
    repeated = before / np.maximum(place, 1)
    last = np.where(place > 0, np.roll(token, 1), 0)
    seen = np.where(place > 0, np.roll(before, 1), 0)
    followed = _earlier(row, token * np.int64(31) + last) / np.maximum(seen, 1)
    trust = seen / (seen + 1)
    spelled_chance, ways = 10.0 ** spelling, []
    for pair, counted, repeats in MIXES:
        again = np.where(place > 0, repeats, 0.0)
        left = 1 - pair * trust
        known = pair * trust * followed + left * (counted * share + again * repeated)
        rest = left * (1 - counted - again)
        # A chance too small for a float counts by its logarithm where nothing else is known.
        chance = np.where(known > 0, np.log10(np.maximum(known + rest * spelled_chance, 1e-300)),
                          np.log10(rest) + spelling)
        ways.append(np.add.reduceat(chance, at))
    best = np.max(ways, axis=0)
    return best + np.log10(np.mean(10.0 ** (ways - best), axis=0))


def _score(fitted: dict[str, np.ndarray], path: str, total: int, kinds: int):
    end = len(fitted["table"]) - 1

    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        word, uses = counts.column("word").to_numpy(), counts.column("total").to_numpy()
        order = np.argsort(word)
        word, uses = word[order], uses[order]
        out = []
        for batch in docs.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                many = words.count + 1
                stops = np.cumsum(words.count)
                token = np.insert(words.hash.view(np.int64), stops, 0)
                count = uses[np.searchsorted(word, token)]
                ids, sizes = _subwords(words, path, np.arange(len(words.hash)))
                ends = np.append(0, np.cumsum(sizes))[stops]
                ids, sizes = np.insert(ids, ends, end), np.insert(sizes, stops, 1)
                at = np.cumsum(many) - many
                each = np.add.reduceat(sizes, at)
                chance = np.add.reduceat(spelled(fitted, ids, each).astype(np.float64), np.cumsum(sizes) - sizes)
                both = _mixed(count / max(total, 1), token, chance, many)
                base = np.log10((count + 1) / (total + kinds + 1))
                out.append(pa.table({
                    "id": part.column("id"), "held_out": part.column("held_out"), "n_tokens": many,
                    "n_known": np.add.reduceat((count > 0).astype(np.int64), at),
                    "train_tokens": np.full(len(many), total),
                    "base_score": np.add.reduceat(base, at), "score": both}))
        return pa.concat_tables(out) if out else _EMPTY
    return run


_EMPTY = pa.table({"id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()),
                   **{c: pa.array([], pa.int64()) for c in ("n_tokens", "n_known", "train_tokens")},
                   "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})


def score_texts(docs: DataFrame, id_col: str, text_col: str, path: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Score every whole text; one fold of the ids is held out from all learning.

    A text is its lower-cased (A-Z) words and an end. Returns one row per input row:
    ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in learning), ``train_tokens``
    (all tokens learned from), ``base_score`` (log10, from word counts with one added) and
    ``score``, the model's log10 probability: a mixture of each word's spelling in subwords by
    causal self-attention, its share of all words, its share of the text so far and what
    followed the word before it there. A null text is empty and has only its end; without texts to learn from, the spelling alone decides. ``path`` is a
    ``.tiktoken`` file all executors have.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       in_fold(id_col, folds, fold).alias("held_out"))
    size = base.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    sharded = base.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards)))
    counts = sharded.repartition(shards, "shard").mapInArrow(_count_words, "shard long, word long, uses long")
    same = Window.partitionBy("word")
    counts = stored(counts.groupBy("word", "shard").agg(F.sum("uses").alias("uses")).select(
        "shard", "word", "uses", F.sum("uses").over(same).alias("total"),
        (F.min("shard").over(same) == F.col("shard")).alias("first")), "word-counts")
    total, kinds = counts.agg(F.sum("uses"), F.count_if(F.col("first") & (F.col("total") > 0))).first()
    fitted = fit_model(base.where("NOT held_out"), path)
    return (sharded.groupBy("shard").cogroup(counts.select("shard", "word", "total").groupBy("shard"))
            .applyInArrow(_score(fitted, path, total or 0, kinds or 0),
                          "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double"))


def document_scores(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Score all ``documents``; the ranks default to those in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, "doc_id", "text", path).withColumnRenamed("id", "doc_id")
