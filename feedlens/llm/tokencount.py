"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

#: What an unknown character scores below the lowest piece, as the tokenizers have it.
UNKNOWN = 10.0
#: Word counts a Python worker remembers before it forgets them all.
WORDS = 500_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))}


class PieceCounter(dict):
    """The number of pieces in the best segmentation of a word; remembers words met.

    An Aho-Corasick automaton names every piece that ends at each character. Going
    through them carries, for each place, the best total score up to there and its number
    of pieces only. Of equal totals the one with the longest last piece wins, which is
    the first the tokenizer meets. A character that is no piece itself is unknown and
    counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN

    def __missing__(self, word: str) -> int:
        text = "▁" + word
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        best, count = [0.0], [0]
        for end, pieces in enumerate(ending, 1):
            top, pieces_to = float("-inf"), 0
            for length, score in pieces:
                total = best[end - length] + score
                if total > top:
                    top, pieces_to = total, count[end - length] + 1
            if not pieces or pieces[-1][0] != 1:
                total = best[end - 1] + self.unknown
                if total > top:
                    top, pieces_to = total, count[end - 1] + len(text[end - 1].encode())
            best.append(top)
            count.append(pieces_to)
        if len(word) <= 64:
            if len(self) > WORDS:
                self.clear()
            self[word] = count[-1]
        return count[-1]


@cache
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def count_tokens(docs: DataFrame, id_col: str, text_col: str, model_path: str) -> DataFrame:
    """The number of unigram pieces of every text, word by word between white space.

    Returns one row per input row: ``id``, ``n_words`` and ``n_tokens``. Null and blank
    texts have none. Each task reads the pieces from ``model_path``, a file all executors
    have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["id", "n_words", "n_tokens"])

    return docs.selectExpr(f"CAST(`{id_col}` AS long) AS id", f"`{text_col}` AS text").mapInArrow(
        run, "id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of ``documents``; the model defaults to that in the folder ``TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, "doc_id", "text", model_path).withColumnRenamed("id", "doc_id")
