"""Secrets in texts: known forms, and random strings that a tokenizer finds hard to shorten."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.bpe import SPLIT, read_ranks

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

#: Runs that could be a random secret: long, with a digit and a letter.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: English text has four characters a token and more, invented words about two; random
#: letters and digits have fewer than this.
CHARS_PER_TOKEN = 1.9
#: Strings that look random but are no secrets: digests of the usual lengths and UUIDs.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
UUID = re.compile(r"(?i)[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}")

Span = tuple[int, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans (start, kind, end) of assigned secrets, access keys and long hex strings.

    Each kind is found leftmost and without overlap; matches that are too short are
    dropped after the search.
    """
    found = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def random_strings(text: str, known: list[Span], encoding: tiktoken.Encoding) -> list[Span]:
    """Further strings of few characters per token, without digests, UUIDs and known spans."""
    found = []
    for m in RUN.finditer(text):
        run = m[0]
        if not any(map(str.isdigit, run)) or not any(map(str.isalpha, run)):
            continue
        if DIGEST.fullmatch(run) or UUID.fullmatch(run):
            continue
        if any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        if len(run) < CHARS_PER_TOKEN * len(encoding.encode_ordinary(run)):
            found.append((m.start(), 3, m.end()))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, ranks_path: str) -> DataFrame:
    """Find secrets in every whole text; a null text counts as empty.

    Returns one row per input row: ``id``, the numbers of assigned secrets, access keys
    and hex strings (``n_assign``, ``n_access``, ``n_hex``) and of further random strings
    (``n_random``), ``base_sha256`` (SHA-256 of the spans of the first three kinds) and
    ``spans``, all spans as ``kind:start:end`` in order of their start, joined by commas.
    Places count code points, ends are exclusive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_path),
                                     special_tokens={})
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts: list[list[int]] = [[], [], [], []]
                sums, spans = [], []
                for value in part.column("text"):
                    text = value.as_py() or ""
                    known = known_secrets(text)
                    every = known + random_strings(text, known, encoding)
                    for kind, column in enumerate(counts):
                        column.append(sum(s[1] == kind for s in every))
                    sums.append(hashlib.sha256(_joined(known).encode()).hexdigest())
                    spans.append(_joined(every))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, pa.int64()) for c in counts),
                     pa.array(sums, pa.string()), pa.array(spans, pa.string())],
                    ["id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.selectExpr(f"CAST(`{id_col}` AS long) AS id", f"`{text_col}` AS text").mapInArrow(
        run, "id long, n_assign long, n_access long, n_hex long, n_random long, "
             "base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Secrets in ``documents``; the ranks default to those in the folder ``TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_secrets(docs, "doc_id", "text", ranks_path).withColumnRenamed("id", "doc_id")
