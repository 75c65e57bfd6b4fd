"""Vectorised word and shingle hashing over Arrow text columns.

The functions work on the UTF-8 bytes of a whole column at once, so a task pays
no Python call per word. Words are runs of bytes other than space and the
control characters 0x09 to 0x0D; A-Z count as a-z. Word identity is a 64-bit
hash of the lower-cased bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; keeps a task's working set in tens of megabytes.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _STEP, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes, one row at least."""
    if not batch.num_rows:
        return
    _, offs = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offs, offs[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


class Words:
    """The words of a text column: row, byte span and hash of each, in order."""

    def __init__(self, column: pa.Array):
        data, offs = text_bytes(column)
        self.rows = len(column)
        self.low = _LOWER[data]
        inside = np.append(~_SPACE[data], False)
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        before[offs] = False
        first = inside & ~before
        self.start = np.flatnonzero(first)
        stop = before & ~inside
        stop[offs] |= np.where(offs > 0, inside[offs - 1], False)
        self.end = np.flatnonzero(stop)
        self.row = np.searchsorted(offs, self.start, "right") - 1
        size = self.end - self.start
        letters = self.low[inside[:-1]]
        at = np.cumsum(size) - size
        if len(size):
            place = np.arange(len(letters)) - np.repeat(at, size)
            codes = _BYTE_CODES[letters] * powers(int(size.max()))[place]
            self.hash = mix(np.add.reduceat(codes, at))
        else:
            self.hash = np.zeros(0, dtype=np.uint64)
        self.count = np.bincount(self.row, minlength=self.rows)
        self.first = np.cumsum(self.count) - self.count

    def text(self, i: int) -> str:
        """The i-th word, lower-cased."""
        return self.low[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each row, ascending, and each row's number of them.

    A row of fewer than ``width`` words has its whole word sequence as its only
    shingle; a row without words has none.
    """
    n = len(words.hash)
    scale = powers(width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(min(width, n)):
        part = words.hash[j:] * scale[j]
        same = words.row[j:] == words.row[:n - j]
        total[:n - j] += np.where(same, part, np.uint64(0))
    sizes = np.where(words.count >= width, words.count - width + 1, np.minimum(words.count, 1))
    place = np.arange(n) - words.first[words.row]
    keep = place < sizes[words.row]
    found = mix(total[keep] + np.minimum(words.count, width)[words.row[keep]].astype(np.uint64))
    row = words.row[keep]
    at = np.cumsum(sizes) - sizes
    for a, b in zip(at.tolist(), (at + sizes).tolist()):
        if b - a > 1:
            found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.bincount(row[new], minlength=words.rows)
