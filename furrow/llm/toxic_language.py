"""Toxic documents by class-conditional Kneser-Ney language models.

Two models of letter sequences, one of toxic and one of ordinary documents,
judge how likely each letter is after the four before it. Where a class has
seen a sequence rarely or never, both models fall back on the same counts,
gathered from all documents: in how many different surroundings shorter
sequences occur. What is merely rare so speaks for neither class, while
inflected and compound forms of an insult still resemble it.

The two log-likelihoods are compared for each letter on average, over the whole
text and over its most toxic passage and words, since a long text may hold a
single insult. A logistic fit on labelled documents turns these differences into
a probability. For the fit, each half of the labelled documents is judged by
models of the other half.

Letters that look or sound alike count as one, and so do digits in their place.
With 24 symbols a model has at most 24**5 = 8 million entries at any corpus
size; one such table of 2-byte numbers, 16 MB, goes to each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.quality import fit_logistic
from furrow.llm.tables import table

# At most about so many labelled documents train the two classes.
SAMPLE = 200_000
ORDER = 5
DISCOUNT = 0.75
# Length of a passage, in letters.
PASSAGE = 100
_ALIKE = ("a4", "b", "ckq", "d", "e3", "f", "g", "h", "ijy1", "l", "m", "n", "o0", "p", "r", "sz5", "t7", "u", "vw", "x")
# Other scripts share three symbols, by the last byte of each character; zero is all that stands between words.
_OTHER, _SKIPPED = 3, 255
SYMBOLS = 1 + len(_ALIKE) + _OTHER
_SYMBOL = np.zeros(256, dtype=np.uint8)
for _number, _letters in enumerate(_ALIKE, 1):
    _SYMBOL[list((_letters + _letters.upper()).encode())] = _number
_SYMBOL[128:192] = 1 + len(_ALIKE) + np.arange(64) % _OTHER
_SYMBOL[192:] = _SKIPPED

# Documents that train no class, and the toxic and ordinary ones of each half.
_UNLABELLED, _TOXIC, _ORDINARY = 0, (1, 2), (3, 4)
_KINDS = 5


def sequences(text: bytes | None) -> np.ndarray:
    """A number for each letter of a UTF-8 text, and each end of a word, with
    the four symbols before it."""
    symbols = _SYMBOL[np.frombuffer(text or b"", np.uint8)]
    symbols = np.concatenate([np.zeros(ORDER, np.uint8), symbols[symbols != _SKIPPED], np.zeros(1, np.uint8)])
    between = symbols == 0
    between[ORDER:] &= between[ORDER - 1 : -1]
    between[:ORDER] = False
    symbols = symbols[~between].astype(np.int32)
    found = np.zeros(len(symbols) - ORDER, dtype=np.int32)
    for place in range(1, ORDER + 1):
        found = found * SYMBOLS + symbols[place : place + len(found)]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence occurs in documents of each kind."""
    for batch in batches:
        kinds = batch.column("kind").to_numpy(zero_copy_only=False)
        held, size = [], 0
        for at, (text, kind) in enumerate(zip(batch.column("text"), kinds), 1):
            held.append(sequences(text.as_py()) * _KINDS + kind)
            size += len(held[-1])
            if size > 1 << 22 or at == batch.num_rows:
                keys, uses = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(uses)], ["key", "uses"])
                held, size = [], 0


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the last symbol after those before it: discounted
    counts, filled up with the probabilities after one symbol less."""
    total = counts.sum(axis=-1, keepdims=True, dtype=np.float32)
    freed = DISCOUNT * (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32)
    found = (np.maximum(counts - np.float32(DISCOUNT), 0) + freed * lower) / np.maximum(total, 1)
    return np.where(total > 0, found, lower).astype(np.float32)


def shared_backoff(counts: np.ndarray) -> np.ndarray:
    """Kneser-Ney probabilities of each symbol after the three before it, from
    the number of different symbols in front of each sequence."""
    seen, surroundings = counts > 0, []
    while seen.ndim > 1:
        surroundings.append(seen.sum(axis=0, dtype=np.float32))
        seen = surroundings[-1] > 0
    lower = np.full(SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
    for counted in reversed(surroundings):
        lower = _smoothed(counted, lower)
    return lower


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """For each sequence, how much likelier the toxic model finds its last
    symbol than the ordinary one does, as a logarithm."""
    return np.log(_smoothed(toxic, lower) / _smoothed(ordinary, lower)).astype(np.float16).ravel()


def differences(text: bytes | None, ratios: np.ndarray) -> list[float]:
    """How the two models differ on a text: per letter over all of it and over
    its most toxic passage, and on its most toxic word and four words; with a
    constant and the length."""
    found = sequences(text)
    if len(found) < 2:
        return [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    each = ratios[found].astype(np.float64)
    sums = np.concatenate([[0.0], np.cumsum(each)])
    passage = (sums[PASSAGE:] - sums[:-PASSAGE]).max() / PASSAGE if len(each) > PASSAGE else sums[-1] / len(each)
    words = np.diff(sums[np.concatenate([[0], np.flatnonzero(found % SYMBOLS == 0) + 1])])
    best = np.sort(np.partition(words, -min(4, len(words)))[-4:])
    return [1.0, np.log(len(each)), 10 * sums[-1] / len(each), 5 * passage, best[-1] / 5, best.sum() / 10]


def _labelled(labels: DataFrame, trains: Column, sample: int) -> DataFrame:
    """Labelled documents that train the classes: (_doc, _kind)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & trains).groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, sample / max(known.count(), 1))
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int")
    kind = F.when(F.col("toxic"), half + _TOXIC[0]).otherwise(half + _ORDINARY[0])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return chosen.select(F.col("doc_id").alias("_doc"), kind.alias("_kind"))


def toxic_language_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """The rows and columns of ``docs`` (doc_id, text) with held_out, score, how
    likely a document is toxic, and predicted, 1 from a score of 0.5 on.

    ``labels`` (doc_id, toxic 0 or 1) tells the classes apart. Labels of
    documents for which ``held_out``, an expression over doc_id, is true or null
    are never read; at most about ``sample`` others are. A null text is judged as an
    empty one. Without labels of both kinds all documents get the share of toxic
    labels, or 0. A document labelled twice is toxic if one label says so.
    Columns with the names of added ones are replaced.
    """
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    # Bounded by ``sample``: 12 bytes a row.
    known = F.broadcast(_labelled(labels, ~F.coalesce(held_out, F.lit(True)), sample))
    text = F.col("text").cast("binary").alias("text")
    kinds = docs.join(known, F.col("doc_id") == F.col("_doc"), "left").select(text, F.coalesce("_kind", F.lit(_UNLABELLED)).alias("kind"))
    # At most one row for each possible sequence and kind.
    found = kinds.mapInArrow(_count, "key int, uses long").groupBy("key").agg(F.sum("uses").alias("uses")).toArrow()
    key, uses = found["key"].to_numpy(), found["uses"].to_numpy()

    def counts(*chosen: int) -> np.ndarray:
        wanted = np.isin(key % _KINDS, chosen)
        return np.bincount(key[wanted] // _KINDS, uses[wanted], SYMBOLS**ORDER).astype(np.float32).reshape((SYMBOLS,) * ORDER)

    present = set(np.unique(key % _KINDS).tolist())
    if not present & set(_TOXIC) or not present & set(_ORDINARY):
        score = F.lit(1.0 if present & set(_TOXIC) else 0.0)
        return docs.withColumn("score", score).withColumn("predicted", score.cast("int"))
    lower = shared_backoff(counts(*range(_KINDS)))
    # Each half is judged by the models of the other.
    halves = [log_ratios(counts(_TOXIC[1 - i]), counts(_ORDINARY[1 - i]), lower) for i in (0, 1)]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("_kind").to_pylist()
            x = [differences(t.as_py(), halves[(kind - 1) % 2]) for t, kind in zip(batch.column("text"), kinds)]
            yield pa.RecordBatch.from_arrays([pa.array([kind in _TOXIC for kind in kinds]), pa.array(x, pa.list_(pa.float64()))], ["toxic", "x"])

    # Six numbers for each labelled document.
    rows = docs.join(known, F.col("doc_id") == F.col("_doc")).select("_kind", text).mapInArrow(described, "toxic boolean, x array<double>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    weights = fit_logistic(x, rows["toxic"].to_numpy().astype(float))
    ratios = log_ratios(counts(*_TOXIC), counts(*_ORDINARY), lower)

    @F.pandas_udf("double")
    def judged(texts: pd.Series) -> pd.Series:
        return pd.Series([float(np.dot(differences(x, ratios), weights)) for x in texts], index=texts.index, dtype="float64")

    return docs.withColumn("score", 1 / (1 + F.exp(-judged(F.col("text").cast("binary"))))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document of a folder is toxic. A fifth of the documents,
    by a checksum of their id, is held out of training to measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, root, "documents").select("doc_id", "text")
    return toxic_language_scores(docs, table(spark, root, "labels"), held_out).drop("text")
