"""Whitening of embeddings along their leading components.

Components come from the covariance matrix by spectrum slicing. For a shift s,
the signs in a factorisation L D L' of (covariance - s) tell how many
eigenvalues lie above s. Halving an interval by these counts isolates each
leading eigenvalue together with its number; Rayleigh quotient iteration then
finds its vector and converges cubically; a last count on both sides certifies
that no eigenvalue was skipped. Only sums over the vectors leave the cluster:
one matrix as wide as an embedding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.tables import stored, table

# Embedding values are fitted in steps of 1/256.
STEPS = 256
_ALPHA = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    By Sylvester's law they are as many as the positive ones of D in
    L D L' = matrix - shift, with symmetric pivoting and blocks of one or two."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(a.diagonal())
        i = j = int(diagonal.argmax())
        others = np.abs(a - np.diag(a.diagonal()))
        largest = others.max()
        if diagonal[i] < _ALPHA * largest:
            i, j = np.unravel_index(others.argmax(), a.shape)
        elif not diagonal[i]:
            break
        block = sorted({int(i), int(j)})
        # A block of two has one positive and one negative eigenvalue.
        positive += 1 if len(block) == 2 else int(a[i, i] > 0)
        rest = np.setdiff1d(np.arange(len(a)), block)
        beside = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - beside @ np.linalg.solve(a[np.ix_(block, block)], beside.T)
        a = (a + a.T) / 2
    return positive


def _refined(matrix: np.ndarray, shift: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """The eigenvalue next to ``shift`` and its vector, orthogonal to those found."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    scale = np.abs(matrix).max()
    for turn in range(50):
        for _ in range(2):
            for other in found:
                vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 4e-16 * scale * len(matrix) ** 0.5:
            break
        # Two steps at the given shift lead into its neighbourhood.
        at = shift if turn < 2 else value
        try:
            vector = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (at + 1e-15 * scale) * np.eye(len(matrix)), vector)
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> list[tuple[float, np.ndarray]]:
    """The largest eigenvalues of a covariance matrix, in falling order, with
    unit eigenvectors; at most ``count``, and none for directions without variance.

    Equal eigenvalues can't be told apart: theirs are any orthogonal vectors
    within their common space."""
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    apart = 1e-14 * top * max(size, 1)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(min(count, count_above(matrix, apart) if top else 0)):
        low, high = apart, top * (1 + 1e-12)
        while True:
            # The wanted eigenvalue lies in (low, high]; narrow it until it is alone.
            while high - low > apart and count_above(matrix, low) - count_above(matrix, high) > 1:
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(matrix, middle) > number else (low, middle)
            value, vector = _refined(matrix, (low + high) / 2, vectors)
            if low < value <= high or high - low <= apart:
                break
            # The iteration ran to a neighbour: start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) > number else (low, middle)
        if count_above(matrix, value + 2 * apart) > number or count_above(matrix, value - 2 * apart) <= number:
            raise ArithmeticError(f"eigenvalue {number + 1} could not be certified")
        values.append(value)
        vectors.append(vector)
    return list(zip(values, vectors))


def _steps(column: str) -> Column:
    """An embedding as whole steps; null for one that is null or holds nulls,
    infinite values or values that are no numbers."""
    value = lambda c: c.cast("double")
    usable = F.forall(column, lambda c: F.coalesce(F.abs(value(c)) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(column, lambda c: F.floor(value(c) * STEPS).cast("long")))


def _products(mean: np.ndarray):
    """Sums of products of centred values, for the rows of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(mean)) - mean
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "product"])

    return run


def whitened(vectors: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """The rows of ``vectors`` with a usable embedding, once for each leading component.

    The covariance is that of the distinct embeddings, in steps of 1/256. Added
    columns are component (from 1), n (distinct embeddings), deviation (the
    squared distance from their mean, times n squared; exact), whitened (the
    centred embedding along the component, in standard deviations), explained
    (the component's share of all variance) and identity_error (how far the
    covariance of all whitened values is from the identity, at most). They
    replace columns of those names.

    Embeddings that are null or hold a null, infinite or undefined value are left
    out. There are fewer components where fewer directions have any variance,
    and so no rows for a single distinct embedding. Embeddings of different
    lengths fail the job.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("_x", _steps(column)).where("_x is not null")
    distinct = stored(rows.select(F.col("_x").alias("x")).distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    n = sums[0]["n"] if sums else 0
    if any(r["n"] != n for r in sums):
        raise ValueError(f"{column} holds vectors of different lengths")
    mean = np.array([r["sum"] / n for r in sums])
    covariance = np.zeros((len(sums), len(sums)))
    if sums:
        products = distinct.mapInArrow(_products(mean), "entry long, product double").groupBy("entry").agg(F.sum("product").alias("product")).toPandas()
        covariance.ravel()[products["entry"]] = products["product"] / n
    found = leading_components(covariance, components)
    axes = np.array([vector / value**0.5 for value, vector in found]).reshape(len(found), len(sums))

    @F.pandas_udf("array<double>")
    def along(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ axes.T) if len(x) else [], index=x.index, dtype=object)

    pairs = [(i, j) for i in range(len(found)) for j in range(i + 1)]
    error = 0.0
    if pairs:
        spread = distinct.select(along("x").alias("w")).agg(*[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(spread, pairs))
    totals = F.array(*[F.lit(r["sum"]) for r in sums]).cast("array<long>")
    deviation = F.aggregate(F.zip_with("_x", totals, lambda x, s: (x * n - s) * (x * n - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    shares = F.array(*[F.lit(float(value / covariance.trace())) for value, _ in found]).cast("array<double>")
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in vectors.columns if c not in added]
    return rows.select(*kept, F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), F.posexplode(along("_x")).alias("_at", "whitened")).select(
        *kept, (F.col("_at") + 1).alias("component"), "n", "deviation", "whitened", F.element_at(shares, F.col("_at") + 1).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings of a folder along their four leading components."""
    return whitened(table(spark, root, "embeddings").select("vec_id", "embedding")).drop("embedding")
