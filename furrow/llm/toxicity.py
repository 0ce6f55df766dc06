"""Toxic documents, known by how their words begin.

Insults come in many inflected and compound forms that share their first
letters. The beginnings of words that labelled toxic documents use more often
than others are chosen, and a logistic model weighs how often a document uses
each. The model is fitted on a bounded sample of labelled documents, of which
only these counts leave the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.quality import SAMPLE, fit_logistic, quality_scores
from furrow.llm.tables import stored, table

# How many beginnings the model weighs.
STARTS = 128
SHORTEST, LONGEST = 4, 8
# Letters and digits, A to Z lower-cased, and all bytes of other scripts; zero for the rest.
_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], dtype=np.uint8)


def word_starts(text: bytes | None) -> np.ndarray:
    """The first four, five, and up to eight bytes of each word of a UTF-8
    text, as numbers; a word gives none that are longer than itself."""
    text = text or b""
    data = np.zeros(len(text) + LONGEST + 1, dtype=np.uint8)
    data[1 : len(text) + 1] = _LETTERS[np.frombuffer(text, np.uint8)]
    first = np.flatnonzero((data[1:] != 0) & (data[:-1] == 0)) + 1
    start, found = np.zeros(len(first), dtype=np.uint64), []
    for place in range(LONGEST):
        byte = data[first + place]
        long = byte != 0
        first, start = first[long], start[long] | byte[long].astype(np.uint64) << np.uint64(8 * place)
        if place + 1 >= SHORTEST:
            found.append(start)
    return np.concatenate(found)


def _features(text: bytes | None, chosen: np.ndarray) -> np.ndarray:
    """A constant, the text's length and its uses of each chosen beginning, as logarithms."""
    starts = word_starts(text)
    place = np.minimum(np.searchsorted(chosen, starts), len(chosen) - 1)
    uses = np.bincount(place[chosen[place] == starts], minlength=len(chosen))
    return np.concatenate([[1.0, np.log1p(len(text or b"")) / 10], np.log1p(uses)])


def _count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many toxic ones, use each beginning."""
    for batch in batches:
        if not batch.num_rows:
            continue
        used = [np.unique(word_starts(x.as_py())) for x in batch.column("text")]
        toxic = np.repeat(batch.column("label").to_numpy(zero_copy_only=False), [len(x) for x in used])
        starts, place = np.unique(np.concatenate(used), return_inverse=True)
        counts = [np.bincount(place, minlength=len(starts)), np.bincount(place, toxic, len(starts)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(starts.view(np.int64)), *map(pa.array, counts)], ["start", "n", "toxic"])


def _model(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, np.ndarray] | float:
    """The chosen beginnings and the weights of the features; or, where the
    labels or words tell nothing apart, the share of toxic documents."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).cast("long").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .withColumnRenamed("doc_id", "_doc")
    )
    # At most ``sample`` ids.
    rows = stored(
        docs.join(F.broadcast(known), F.col("doc_id") == F.col("_doc")).select("label", F.col("text").cast("binary").alias("text")), "toxicity-sample"
    )
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    expected = F.col("n") * share
    best = (
        rows.mapInArrow(_count_starts, "start long, n long, toxic long")
        .groupBy("start")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") > expected)
        .orderBy(F.desc((F.col("toxic") - expected) / F.sqrt(expected + 1)), "start")
        .limit(STARTS)
    )
    chosen = np.sort(np.array([r["start"] for r in best.collect()], dtype=np.int64).view(np.uint64))
    if not len(chosen):
        return float(share)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_features(x.as_py(), chosen).astype(np.float32).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "x"])

    found = rows.mapInArrow(described, "label long, x binary").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), np.float32).reshape(found.num_rows, -1).astype(np.float64)
    return chosen, fit_logistic(x, found["label"].to_numpy(), penalty=1.0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The rows and columns of ``docs`` (doc_id, text) with toxicity, a
    probability, and toxic, whether it reaches ``threshold``.

    ``labels`` (doc_id, toxic 0 or 1) trains the model, on ``sample`` rows at
    most. A null text is judged as an empty one. Without labels of both kinds
    all documents get the share of toxic labels, or 0. Columns of ``docs`` with
    the names of added ones are replaced.
    """
    model = _model(docs, labels, sample)
    if isinstance(model, float):
        return docs.withColumn("toxicity", F.lit(model)).withColumn("toxic", F.col("toxicity") >= threshold)
    chosen, weights = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(_features(x, chosen) @ weights) for x in texts], index=texts.index, dtype="float64")

    probability = 1 / (1 + F.exp(-score(F.col("text").cast("binary"))))
    return docs.withColumn("toxicity", probability).withColumn("toxic", F.col("toxicity") >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Posterior quality of every document and whether it is accepted, and
    how likely it is toxic."""
    labels = table(spark, root, "labels")
    scores = quality_scores(toxicity_scores(table(spark, root, "documents"), labels), labels)
    last = ["toxicity", "toxic"]
    return scores.select(*[c for c in scores.columns if c not in ("text", "n_chars", *last)], *last)
