"""Document quality by hierarchical empirical Bayes.

A logistic model of a text's shape gives each document evidence of its own.
The mean quality of its host, and of its section within the host, is estimated
from that evidence with beta priors: sections shrink toward their host and
hosts toward the corpus, the more the fewer documents they have. How strongly
is estimated from the spread between hosts and between sections. A document's
posterior joins its own evidence with its section's mean without it.

The model is fitted on a bounded sample of labelled documents, of which only a
few numbers per row leave the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from furrow.llm.tables import stored

SAMPLE = 20_000


MEASURES = ("length", "distinct", "symbols", "bars", "shouts", "digits", "stops", "capitals", "word_length")
# The characters that each of the middle measures counts.
_COUNTED = (b"%*#&$@^~<>{}=_\\", b"|", b"!", b"0123456789", b".,;:", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLASSES = np.zeros((256, len(_COUNTED)))
for _i, _characters in enumerate(_COUNTED):
    _CLASSES[list(_characters), _i] = 1


def measures(text: bytes | None) -> np.ndarray:
    """Numbers between 0 and about 2 that describe the shape of a UTF-8 text."""
    text = text or b""
    words = text.split()
    count, size = max(len(words), 1), max(len(text), 1)
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    classes[:5] = np.minimum(2.0, classes[:5] / count)
    classes[5] /= size
    return np.array([np.log1p(count) / 10, len(set(words)) / count, *classes, min(3.0, size / count / 10)])


@F.pandas_udf(ArrayType(DoubleType()))
def _measured(texts: pd.Series) -> pd.Series:
    return texts.map(measures)


def _expanded(x: np.ndarray) -> np.ndarray:
    """A constant, the measures, and their square roots and squares."""
    return np.hstack([np.ones((len(x), 1)), x, np.sqrt(x), x * x])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _model(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[np.ndarray, float]:
    """Weights of the expanded measures, and the share of good documents."""
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
        .withColumnRenamed("doc_id", "_doc")
    )
    # At most ``sample`` ids.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("_good", _measured(F.col("text").cast("binary")).alias("x"))
    found = np.array([[r["_good"], *r["x"]] for r in rows.collect()], dtype=np.float64).reshape(-1, len(MEASURES) + 1)
    good = found[:, 0] > 0
    if good.all() or not good.any():
        return np.zeros(1 + 3 * len(MEASURES)), 1.0 if len(found) == 0 else float(good.mean())
    return fit_logistic(_expanded(found[:, 1:]), good), float(good.mean())


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents a group's prior is worth, from the spread of the
    group means (good / n) around their prior means, by moments."""
    prior = F.col("prior")
    noise = prior * (1 - prior)
    found = groups.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum(noise).alias("noise"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)).alias("spread"), F.sum(F.col("n") * noise).alias("all_noise"),
    ).first()
    if not found["n"] or not found["all_noise"]:
        return 100.0
    between = max(found["spread"] - found["noise"], 1e-3 * found["all_noise"]) / found["n"]
    return float(np.clip(found["all_noise"] / found["n"] / between - 1, 1.0, 10_000.0))


def quality_scores(
    docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang", threshold: float = 0.5, sample: int = SAMPLE
) -> DataFrame:
    """The rows and columns of ``docs`` (doc_id, text, and the columns named by
    ``host`` and ``section``) with evidence, host_quality, section_quality,
    quality (the posterior) and accepted.

    ``labels`` (doc_id, quality 0 or 1) trains the model, on ``sample`` rows at
    most. A null text is judged as an empty one; a null host or section is one
    of its own. Without labels of both kinds the texts give no evidence, and
    all documents are accepted if none is labelled bad. Columns of ``docs``
    with the names of added ones are replaced.
    """
    added = ["evidence", "host_quality", "section_quality", "quality", "accepted"]
    kept = [c for c in docs.columns if c not in added]
    docs = docs.select(*kept)
    weights, base = _model(docs, labels, sample)
    # Labels of one kind only say how good documents are on the whole.
    constant = None if weights.any() else float(np.log((base + 1e-6) / (1 - base + 1e-6)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if constant is not None or texts.empty:
            return pd.Series(constant or 0.0, index=texts.index, dtype="float64")
        return pd.Series(_expanded(np.stack([measures(x) for x in texts])) @ weights, index=texts.index)

    key = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("none"))
    judged = docs.withColumn("_score", score(F.col("text").cast("binary"))).withColumn("_host", key(host)).withColumn("_section", key(section))

    probability = 1 / (1 + F.exp(-F.col("_score")))
    sections = stored(judged.groupBy("_host", "_section").agg(F.count(F.lit(1)).alias("n"), F.sum(probability).alias("good")), "sections")
    whole = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    mean = base if whole is None else whole
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("prior", F.lit(mean))
    host_strength = _strength(hosts)
    shrunk = lambda good, n, strength, prior: (good + strength * prior) / (n + strength)
    hosts = hosts.select("_host", F.col("n").alias("_host_n"), F.col("good").alias("_host_good"))
    sections = sections.join(hosts, "_host").withColumn("prior", shrunk(F.col("_host_good"), F.col("_host_n"), host_strength, mean))
    strength = _strength(sections)
    # A document's own text speaks for it once, so it is left out of its groups.
    host_quality = shrunk(F.greatest(F.col("_host_good") - probability, F.lit(0.0)), F.col("_host_n") - 1, host_strength, mean)
    section_quality = shrunk(F.greatest(F.col("_good") - probability, F.lit(0.0)), F.col("_n") - 1, strength, F.col("host_quality"))
    posterior = F.col("evidence") + _logit(F.col("section_quality"))
    return (
        judged.join(sections.drop("prior").withColumnsRenamed({"n": "_n", "good": "_good"}), ["_host", "_section"])
        .withColumn("host_quality", host_quality)
        .withColumn("section_quality", section_quality)
        .withColumn("evidence", F.col("_score") - _logit(F.lit(base)))
        .withColumn("quality", 1 / (1 + F.exp(-posterior)))
        .withColumn("accepted", F.col("quality") >= threshold)
        .select(*kept, *added)
    )
