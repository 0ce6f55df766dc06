"""Toxic-language scores: the models against a direct formulation, and held-out accuracy."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import toxic_language as tl


def test_sequences_of_odd_texts():
    def shown(text):
        # The last symbol of each sequence, and the one before it.
        return [(int(x) // tl.SYMBOLS % tl.SYMBOLS, int(x) % tl.SYMBOLS) for x in tl.sequences(text)]

    assert shown(b"Ab, a!") == shown(b"4B  A") == [(0, 1), (1, 2), (2, 0), (0, 1), (1, 0)]
    assert tl.sequences(None).tolist() == tl.sequences(b"").tolist() == tl.sequences(b" ..\n").tolist()
    assert len(tl.sequences("éé 日本".encode())) == 2 + 1 + 4 + 1


def test_smoothing_equals_a_direct_formulation():
    rng = random.Random(1)
    text = " ".join("".join(rng.choice("abcde") for _ in range(rng.randint(1, 6))) for _ in range(400)).encode()
    runs = [tuple(int(x) // tl.SYMBOLS**i % tl.SYMBOLS for i in reversed(range(5))) for x in tl.sequences(text)]
    counts = np.zeros((tl.SYMBOLS,) * 5, dtype=np.float32)
    for run in runs:
        counts[run] += 1
    before = [defaultdict(set) for _ in range(5)]
    for run in runs:
        for size in range(1, 5):
            before[size][run[5 - size :]].add(run[4 - size])

    def probability(run):
        if not run:
            return 1 / tl.SYMBOLS
        beside = [len(before[len(run)].get(run[:-1] + (s,), ())) for s in range(tl.SYMBOLS)]
        if not sum(beside):
            return probability(run[1:])
        return (max(beside[run[-1]] - 0.75, 0) + 0.75 * sum(b > 0 for b in beside) * probability(run[1:])) / sum(beside)

    lower = tl.shared_backoff(counts)
    assert np.allclose(lower.sum(axis=-1), 1, atol=1e-4)
    for run in rng.sample(runs, 50) + [(0, 1, 2, 3, 9)]:
        assert lower[run[1:]] == pytest.approx(probability(run[1:]), rel=1e-4)
    # What no class has seen speaks for neither.
    ratios = tl.log_ratios(counts, counts * 3, lower).reshape(counts.shape)
    assert ratios[9, 9, 9, 9, 9] == 0 and np.isfinite(ratios).all()


def corpus(size: int) -> list[tuple]:
    """Random words, and in every fourth document a few made-up insults in many forms."""
    rng = random.Random(8)
    parts = ["ba", "ne", "to", "ri", "lu", "sha", "ke", "mo", "di", "pa"]
    word = lambda: "".join(rng.choice(parts) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(size):
        words = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(2 if i % 4 == 0 else 0):
            words[rng.randrange(len(words))] = rng.choice(["grumblefoot", "Sn0ttwit"]) + rng.choice(["", "s", "ish", "ery,"])
        rows.append((i, " ".join(words), None))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = corpus(1500) + [(None, None, None), (5000, None, None), (5001, "", None), (5002, " ?", None), (0, "ba ne " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = [(i, int(i % 4 == 0)) for i in range(1500)] + [(None, 1), (3, None), (8, 0)]
    held_out = F.col("doc_id") % 5 == 0
    scored = tl.toxic_language_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), held_out)
    found = [r for r in scored.collect()]
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id and r.doc_id < 1500]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen]) > 0.97
    # Held-out labels change nothing.
    turned = [(i, 1 - t if i is not None and i % 5 == 0 and t is not None else t) for i, t in labels]
    again = tl.toxic_language_scores(docs, spark.createDataFrame(turned, "doc_id long, toxic int"), held_out).collect()
    assert sorted(r.score for r in again) == pytest.approx(sorted(r.score for r in found))


def test_labels_of_one_kind_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in tl.toxic_language_scores(docs, labels, F.lit(False)).collect()} == {1.0}
    assert {r.score for r in tl.toxic_language_scores(docs, labels.limit(0), F.lit(False)).collect()} == {0.0}
    assert tl.toxic_language_scores(docs.limit(0), labels, F.lit(False)).count() == 0


def test_held_out_accuracy_on_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = tl.toxic_documents(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    toxic = found["toxic"] == 1
    assert found.loc[toxic, "predicted"].mean() > 0.6 and found.loc[~toxic, "predicted"].mean() < 0.02
