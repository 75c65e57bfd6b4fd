"""Fill-in-the-middle training text: cut each text in three and move the middle to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.arrowtext import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Positions are kept in chunks of 2^16. A chunk's values stand in an array up to this many,
#: where 16 bits each take less room than one bit for every possible value.
CHUNK_BITS = 16
ARRAY_MOST = 4096


class ArrayChunk:
    """Few positions, listed."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapChunk:
    """Many scattered positions: one bit for each possible one."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(1 << CHUNK_BITS, dtype=bool)
        bits[values] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.upto, rank, "right"))
        word = int(self.words[at])
        for _ in range(rank - (int(self.upto[at - 1]) if at else 0)):
            word &= word - 1
        return 64 * at + (word & -word).bit_length() - 1


class RunChunk:
    """Positions that mostly follow each other: first position of each run and ranks before it."""

    def __init__(self, values: np.ndarray, first: np.ndarray):
        self.before, self.start = first, values[first]

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.start[run]) + rank - int(self.before[run])


class BoundarySet:
    """A set of positions that finds its n-th least one without listing all.

    Each chunk takes the smallest of its three forms. The counts of positions up to the end
    of each chunk lead to the right chunk, whose own search then gives the position.
    """

    def __init__(self, positions: np.ndarray):
        chunk = positions >> CHUNK_BITS
        edges = np.flatnonzero(np.diff(chunk, prepend=-1))
        self.keys = chunk[edges]
        self.upto = np.append(edges[1:], len(positions))
        self.chunks = [self._chunk(positions[a:b] & ((1 << CHUNK_BITS) - 1))
                       for a, b in zip(edges.tolist(), self.upto.tolist())]

    @staticmethod
    def _chunk(values: np.ndarray) -> ArrayChunk | BitmapChunk | RunChunk:
        runs = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        if 2 * len(runs) < min(len(values), ARRAY_MOST):
            return RunChunk(values, runs)
        return ArrayChunk(values) if len(values) <= ARRAY_MOST else BitmapChunk(values)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, rank: int) -> int:
        """The position with ``rank`` lesser ones in the set."""
        at = int(np.searchsorted(self.upto, rank, "right"))
        before = int(self.upto[at - 1]) if at else 0
        return (int(self.keys[at]) << CHUNK_BITS) + self.chunks[at].select(rank - before)


def unit_ends(text: str) -> BoundarySet:
    """Where the units of a text end: runs of A-Z and a-z, and every other character alone."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = (points | 32) - np.uint32(97) < 26
    inside = letter[:-1] & letter[1:]
    return BoundarySet(np.append(np.flatnonzero(~inside) + 1, len(text)) if text else np.zeros(0, np.int64))


def transform(text: str, key: str, plain_percent: int, suffix_first_percent: int
              ) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, lengths of prefix and middle, and output of one text; ``key`` decides the cuts."""
    ends = unit_ends(text)
    n = len(ends)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or form % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    a, b = (ends.select(cut - 1) if cut else 0 for cut in sorted((one % (n + 1), two % (n + 1))))
    if order % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
    return n, "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"


def fill_in_middle(docs: DataFrame, id_col: str, text_col: str, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every text so that a model learns to fill in what is missing in its middle.

    Returns one row per input row: ``id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. In form psm the prefix comes first, in spm the suffix;
    plain texts are left as they are: a tenth of all, empty ones and those that hold a marker
    themselves. Seed and id alone decide form and cuts, so repeated rows come out alike and a
    retried task repeats itself; rows without an id all use the same draw. A null text counts
    as empty. Very long texts are cut whole; other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("id")
                rows = [transform(text or "", f"{seed}:{'' if i is None else i}", plain_percent, suffix_first_percent)
                        for i, text in zip(ids.to_pylist(), part.column("text").to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.selectExpr(f"CAST(`{id_col}` AS long) AS id", f"`{text_col}` AS text").mapInArrow(
        run, "id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text an output was made from."""
    def joined(parts: Column) -> Column:
        first, second, third = (F.get(parts, i) for i in (1, 2, 3))
        return F.when(form == "psm", F.concat(first, third, second)).otherwise(F.concat(second, third, first))

    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).otherwise(F.transform(F.array(parts), joined)[0])


def document_infill(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the rearranged ``documents`` and of the texts rebuilt from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return fill_in_middle(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
