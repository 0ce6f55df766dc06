"""Find secrets in texts: known shapes, and strings that nothing around them explains.

Three patterns find assigned passwords and tokens, access keys and long hex
strings. Beyond them, a string in a sensitive context (after a word such as
``credential`` and a colon or equals sign, or after ``bearer``) is compressed
with Zstandard, primed with the surrounding text and a dictionary of common
identifiers. Names, placeholders and repeated values cost few extra bytes;
random keys cost about as many as they have characters, and are reported. A
string of any length is measured whole, and then by its longer parts between
dots, since signed tokens carry readable claims before a random signature.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import table

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# A whole word and the colon or equals sign after it, or ``bearer``; then what the word must hold, and the value.
_BEFORE = re.compile(r"""(?<![a-z_-])([a-z_-]++)["']?\s{0,3}[:=]\s{0,3}["']?|\bbearer\s{1,3}""", re.IGNORECASE | re.ASCII)
_SENSITIVE = re.compile(r"credential|private|auth|access|key|pwd|pass|login|session|signature", re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"[A-Za-z0-9+/_.=~-]{12,}")
# Identifiers and placeholders that commonly stand where a secret could.
_IDENTIFIERS = (
    b"true false null none undefined localhost example.com username password changeme placeholder your-api-key-here "
    b"xxxxxxxxxxxxxxxx 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ application/json text/html "
    b"utf-8 request response session authorization authentication configuration environment production development "
    b"process.env os.environ getenv config settings parameters public private access secret token credentials client "
    b"server database connection string function return import class self this value default http:// https:// www. "
)
CONTEXT = 2048
# Extra compressed bytes per character from which a string counts as random.
# Random letters and digits carry about 6 bits each, or 0.75 bytes.
NOVELTY = 0.7
# Characters from which a part between dots is measured by itself.
PART = 32


_PRIMED = zstandard.ZstdCompressionDict(_IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def extra_bytes(candidate: bytes, context: bytes) -> int:
    """Compressed bytes that ``candidate`` adds to its surroundings, primed with
    common identifiers."""
    compressor = zstandard.ZstdCompressor(level=19, dict_data=_PRIMED, write_content_size=False)
    # The identifiers stand in the text too, where the coder is already warm.
    around = _IDENTIFIERS + context
    return len(compressor.compress(around + candidate)) - len(compressor.compress(around))


def is_novel(candidate: str, context: str) -> bool:
    """Whether ``candidate``, or a longer part of it between dots, looks random in ``context``."""
    parts = [x for x in candidate.split(".") if PART <= len(x) < len(candidate)]
    return any(extra_bytes(x.encode(), context.encode()) >= NOVELTY * len(x) for x in (candidate, *parts))


def sensitive_values(text: str) -> Iterator[tuple[int, int]]:
    """Where the strings of twelve characters or more in sensitive places start and end."""
    at = 0
    while before := _BEFORE.search(text, at):
        at = before.end()
        if before[1] is None or _SENSITIVE.search(before[1]):
            if value := _VALUE.match(text, at):
                yield value.span()
                at = value.end()


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding, in order; kinds number KINDS, and
    ends are exclusive. Positions count code points."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = list(spans)
    for start, end in sensitive_values(text):
        if any(a < end and start < b for a, _, b in known):
            continue
        context = text[max(0, start - CONTEXT) : start] + text[end : end + CONTEXT]
        if is_novel(text[start:end], context):
            spans.append((start, 3, end))
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            spans = find_spans(text.as_py() or "")
            base = [x for x in spans if x[1] < 3]
            counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:4]], *[pa.array(c, pa.string()) for c in columns[4:]]],
            ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"],
        )


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): findings per kind, all spans
    as ``kind:start:end`` joined by commas, and a SHA-256 of those that the
    three fixed patterns found. A null text has none. Other columns are
    ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    )


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    found = secret_spans(table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")
