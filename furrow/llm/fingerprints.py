"""Fingerprints of documents as threshold-scaled sketches.

A fingerprint keeps every five-word shingle whose 64-bit hash lies below a
fixed fraction of the hash range, so it grows with its document. Two sketches
therefore sample the same shingles, and containment can be estimated between a
short note and a whole book; the union of two sketches is the sketch of both
texts together. The smallest hash is always kept, so that short texts have a
fingerprint too.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from furrow.llm.shingles import distinct, shingle_hashes

# One shingle in so many is kept. Fewer leave short texts with a handful of
# hashes, which say little about how alike they are.
SCALE = 4
_LIMIT = np.uint64(2**64 // SCALE)


def _written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), dtype="<u8")


def sketch(text: bytes | None) -> str:
    """The fingerprint of a UTF-8 text: its kept hashes, sorted, in base 64."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return ""
    kept = distinct(hashes[hashes < _LIMIT])
    return _written(kept if len(kept) else hashes.min(keepdims=True))


def merged(a: str | None, b: str | None) -> str:
    """The fingerprint of two texts together, from their fingerprints."""
    both = distinct(np.concatenate([_read(a), _read(b)]))
    return _written(both[: max(1, int(np.searchsorted(both, _LIMIT)))])


def likeness(a: str | None, b: str | None) -> float:
    """Estimated share of common shingles among all of both texts (Jaccard).

    Two texts without words are alike; one without words is like no other."""
    x, y = _read(a), _read(b)
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def containment(a: str | None, b: str | None) -> float:
    """Estimated share of the first text's shingles that the second holds."""
    x = _read(a)
    return len(np.intersect1d(x, _read(b), assume_unique=True)) / len(x) if len(x) else 1.0


def fingerprint_of(column: str):
    """Fingerprint column of a text column; a null text counts as an empty one."""

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(sketch).astype(object)

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, StringType())(F.coalesce(F.col(column), F.lit("")).cast("binary"))


def _pair_udf(f, kind):
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([f(x, y) for x, y in zip(a, b)], index=a.index, dtype="object" if isinstance(kind, StringType) else "float64")

    run.__annotations__ = {"a": pd.Series, "b": pd.Series, "return": pd.Series}
    return lambda a, b: F.pandas_udf(run, kind)(F.col(a), F.col(b))


# Functions of two fingerprint columns.
likeness_of = _pair_udf(likeness, DoubleType())
containment_of = _pair_udf(containment, DoubleType())
merged_of = _pair_udf(merged, StringType())


def fingerprinted(docs: DataFrame, **columns: str) -> DataFrame:
    """``docs`` with a fingerprint column for each given text column:
    ``fingerprinted(docs, fingerprint="text")``. Columns with those names are
    replaced; all rows come back."""
    return docs.withColumns({name: fingerprint_of(text) for name, text in columns.items()})
