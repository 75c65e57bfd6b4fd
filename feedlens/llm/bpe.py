"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Words are encoded one match at a time; white space is Unicode's White_Space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A match starts at every space that stands before something else than white space.
_WORD_STARTS = regex.compile(r"(?=\x20\P{White_Space})", regex.V1)
#: States, token pairs and words a Python worker remembers before it forgets them all.
STATES, PAIRS, WORDS = 300_000, 400_000, 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Transducer:
    """Reads bytes and tells the last token of the BPE encoding of all it has read.

    A sequence of tokens is the encoding of its bytes exactly when each two neighbours
    are the encoding of theirs. That makes a nondeterministic transducer: it has read
    some tokens and part of a next one, and may end a token only after one it is
    compatible with. Its determinised states are built when first reached: each holds
    every last token and number of a part of the next still possible, one after another.
    As bytes have one encoding, one token at most can end at each of them, and the last
    tokens lead back to the start.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        parts = {token[:i] for token in ranks for i in range(1, len(token))}
        number = {part: i for i, part in enumerate(parts, 1)} | {b"": 0}
        #: By part number and next byte: the longer part's number (0: no token goes on) and its token.
        self.longer = {number[part[:-1]] << 8 | part[-1]: (number.get(part, 0), part if part in ranks else b"")
                       for part in parts | ranks.keys()}
        self.moves: dict[int, tuple[bytes, int]] = {}
        self.restart()

    def restart(self) -> None:
        """Forget all states built so far."""
        self.states = [(b"", 0)]
        self.known = {self.states[0]: 0}
        self.moves.clear()

    def merged_from(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merge into a longer one last; None if its bytes never become it."""
        if token not in self.halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
                i = min(range(len(ranks)), key=ranks.__getitem__)
                if ranks[i] == 1 << 60:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def follows(self, a: bytes, b: bytes) -> bool:
        """Whether token b can stand right after token a, or first if a is empty."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) > PAIRS:
                self.pairs.clear()
            found = (len(b) == 1 or self.merged_from(b) is not None) and (not a or self.stay_apart(a, b))
            self.pairs[a, b] = found
        return found

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether no merge across the border of two tokens comes before those within them.

        Takes the merges within both back, the latest first, and looks at the tokens that
        stood at the border then. Of equal merges, the left one comes first. A token ranks
        above the two it merges from, as in any trained vocabulary.
        """
        ranks, before = self.ranks, 1 << 60
        while ranks.get(a + b, 1 << 60) >= before:
            if len(a) > 1 and (len(b) == 1 or ranks[a] > ranks[b]):
                before = ranks[a]
                a = self.merged_from(a)[1]
            elif len(b) > 1:
                before = ranks[b] + 1
                b = self.merged_from(b)[0]
            else:
                return True
        return False

    def read(self, state: int, byte: int) -> tuple[bytes, list]:
        """The token that ends at a byte read in a state, and what is possible after it."""
        ahead, ended = [], b""
        pairs = iter(self.states[state >> 8])
        for last, part in zip(pairs, pairs):
            found = self.longer.get(part << 8 | byte)
            if found:
                part, token = found
                if part:
                    ahead += last, part
                if token and not ended and self.follows(last, token):
                    ended = token
        return ended, ahead

    def step(self, state: int, byte: int) -> tuple[bytes, int]:
        """Build the transition of a state on a byte: the token that ends there, next state."""
        ended, ahead = self.read(state, byte)
        after = (*ahead, ended, 0)
        full = len(self.states) > STATES
        if full:
            self.restart()
        target = self.known.get(after)
        if target is None:
            target = self.known[after] = len(self.states) << 8
            self.states.append(after)
        found = ended, target
        if not full:
            self.moves[state | byte] = found
        return found

    def encode(self, data: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        if whole is not None or not data:
            return [whole] if data else []
        ended, state, moves = [], 0, self.moves
        for byte in data[:-1]:
            token, state = moves.get(state | byte) or self.step(state, byte)
            ended.append(token)
        # no state is built for what could follow the last byte
        token = (moves.get(state | data[-1]) or self.read(state, data[-1]))[0]
        ids, at = [self.ranks[token]], len(data) - len(token)
        while at:
            token = ended[at - 1]
            ids.append(self.ranks[token])
            at -= len(token)
        return ids[::-1]


class Encoder(dict):
    """Ids of texts; a dictionary of the words met and of their matches, filled on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.machine = Transducer(ranks)
        self.split = regex.compile(SPLIT, regex.V1)

    def __missing__(self, word: str) -> tuple[int, ...]:
        # a match of the split pattern is the only match in itself
        matches = [word] if word[1:].isalpha() and word[0] == " " else self.split.findall(word)
        if len(matches) == 1:
            ids = tuple(self.machine.encode(word.encode("utf-8")))
        else:
            ids = tuple(chain.from_iterable(map(self.__getitem__, matches)))
        if len(word) <= 64:
            if len(self) > WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text; equal to encoding each match of the split pattern."""
        words = text.split(" ")
        if all(words) and not any(map(str.isspace, {w[0] for w in words[1:]})):
            words[1:] = [" " + w for w in words[1:]]
        else:
            words = _WORD_STARTS.split(text)
        return list(chain.from_iterable(map(self.__getitem__, words)))


@cache
def worker_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept by a Python worker from task to task."""
    return Encoder(read_ranks(path))


class Utf8Stream:
    """Turns bytes that arrive in any portions into text, holding back unfinished characters.

    The state is the bytes of the character begun last. Bytes that cannot be UTF-8
    come out as the replacement character.
    """

    def __init__(self) -> None:
        self.begun = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.begun + data
        end = len(data)
        for back in range(1, min(3, end) + 1):
            lead = data[end - back]
            if lead >= 0xC0:
                needs = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                end -= back if back < needs and not last else 0
                break
            if lead < 0x80:
                break
        self.begun = data[end:]
        return data[:end].decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids, a piece for every id that completes a character."""
    stream = Utf8Stream()
    for i in ids:
        text = stream.feed(tokens[i])
        if text:
            yield text
    if text := stream.feed(b"", last=True):
        yield text


def encode_documents(docs: DataFrame, id_col: str, text_col: str, ranks_path: str) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per input row: ``id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by one space) and ``decoded_sha256`` (of the decoded text's bytes), both in
    lower-case hex. A null text is encoded as an empty one. Each task reads the ranks
    from ``ranks_path``, a file all executors have.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks_path)
        tokens = encoder.machine.tokens
        decimal = {i: str(i) for i in tokens}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts, ids_sums, text_sums = [], [], []
                for text in part.column("text"):
                    ids = encoder.encode(text.as_py() or "")
                    counts.append(len(ids))
                    ids_sums.append(hashlib.sha256(
                        " ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text_sum, stream = hashlib.sha256(), Utf8Stream()
                    for i in range(0, len(ids), 65536):
                        data = b"".join(map(tokens.__getitem__, ids[i:i + 65536]))
                        text_sum.update(stream.feed(data).encode())
                    text_sum.update(stream.feed(b"", last=True).encode())
                    text_sums.append(text_sum.hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()),
                     pa.array(text_sums, pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.selectExpr(f"CAST(`{id_col}` AS long) AS id", f"`{text_col}` AS text")
            .mapInArrow(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all ``documents``; the ranks default to those in the folder ``TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(docs, "doc_id", "text", ranks_path).withColumnRenamed("id", "doc_id")
