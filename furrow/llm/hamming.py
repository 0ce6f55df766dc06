"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into four segments, each with an index of its own. A
query looks up its segments, then all values one bit away, and so on. After
radius r on all segments, every code within 4 * r + 3 bits has been seen, so a
query stops as soon as its k-th verified distance lies within the radius that
is provably covered. Where a radius has more values than the index has codes,
the remaining codes are compared directly.

Spark deals the codes into shards and the queries into blocks; each task
searches one shard for one block, and the best of all shards are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from furrow.llm.tables import stored, table

SEGMENTS, BITS = 4, 16
SHARD_ROWS = 1_000_000
BLOCK_QUERIES = 100_000
_SHIFTS = (np.arange(SEGMENTS) * BITS).astype(np.uint64)
_ONES = np.uint64(2**BITS - 1)


def _segments(codes: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> _SHIFTS) & _ONES


class SegmentIndex:
    """Codes sorted by each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = _segments(codes).astype(np.int64)
        self.order = [np.argsort(parts[:, s], kind="stable") for s in range(SEGMENTS)]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(parts[:, s], minlength=2**BITS))]) for s in range(SEGMENTS)]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) positions that hold the k nearest codes of
        every query and all ties of the k-th."""
        own = _segments(queries).astype(np.int64)
        seen = np.zeros((len(queries), 66), dtype=np.int64)
        limit = np.full(len(queries), 64, dtype=np.int64)
        active = np.arange(len(queries))
        found = []

        def keep(q: np.ndarray, c: np.ndarray, d: np.ndarray) -> None:
            near = d <= limit[q]
            found.append((q[near], c[near], d[near]))
            np.add.at(seen, (q[near], d[near]), 1)

        for radius in range(BITS + 1):
            masks = [sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)]
            for s in range(SEGMENTS):
                if not len(active):
                    break
                if len(masks) * SEGMENTS > len(self.codes) or radius > BITS // 2:
                    # Compare with all codes not seen yet.
                    for q in active:
                        apart = np.bitwise_count(_segments(self.codes ^ queries[q]))
                        new = np.flatnonzero((apart[:, :s] > radius).all(axis=1) & (apart[:, s:] >= radius).all(axis=1))
                        keep(np.full(len(new), q), new, apart[new].sum(axis=1, dtype=np.int64))
                    active = active[:0]
                    break
                for mask in masks:
                    value = own[active, s] ^ mask
                    start, size = self.starts[s][value], self.starts[s][value + 1] - self.starts[s][value]
                    q = np.repeat(active, size)
                    if not len(q):
                        continue
                    at = np.arange(len(q)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
                    c = self.order[s][at]
                    apart = np.bitwise_count(_segments(self.codes[c] ^ queries[q]))
                    # Only where no earlier lookup has met this code.
                    new = (apart[:, :s] > radius).all(axis=1) & (apart[:, s + 1 :] >= radius).all(axis=1)
                    keep(q[new], c[new], apart[new].sum(axis=1, dtype=np.int64))
                counts = np.cumsum(seen[active], axis=1)
                full = counts[:, -1] >= k
                limit[active[full]] = np.argmax(counts[full] >= k, axis=1)
                done = full & (limit[active] <= SEGMENTS * radius + s) | (counts[:, -1] == len(self.codes))
                active = active[~done]
        q, c, d = (np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in zip(*found or [((), (), ())]))
        counts = np.cumsum(seen, axis=1)
        limit = np.where(counts[:, -1] >= k, np.argmax(counts >= k, axis=1), 64)
        near = d <= limit[q]
        return q[near], c[near], d[near]


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with a 64-bit code: the signs of the first 64 numbers of
    ``column``. Missing numbers count as negative; a null vector has no code."""

    def run(values: pd.Series) -> pd.Series:
        codes = []
        for x in values:
            bits = np.zeros(64, dtype=np.uint8)
            if x is not None:
                bits[: min(64, len(x))] = np.asarray(x[:64], dtype=np.float64) > 0
            codes.append(np.packbits(bits).view(np.int64)[0])
        return pd.Series(codes, index=values.index, dtype="int64")

    run.__annotations__ = {"values": pd.Series, "return": pd.Series}
    return vectors.withColumn("code", F.when(F.col(column).isNotNull(), F.pandas_udf(run, LongType())(column)))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest codes of every query, both given as (id, code):
    query_id, neighbour_id, distance and rank (from 1). Ties go to the smaller
    id, and a query does not find its own id. Rows without id or code are left
    out; with fewer than ``k`` other codes, all are returned."""
    spark = codes.sparkSession
    codes = stored(codes.select("id", "code").dropna(), "codes")
    queries = stored(queries.select("id", "code").dropna(), "code-queries")
    rows, asked = codes.count(), queries.count()
    # Small tables are spread over the cores; large shards bound the copies of the queries.
    shards = max(1, -(-rows // shard_rows), min(-(-rows // 8192), spark.sparkContext.defaultParallelism))
    blocks = max(1, -(-asked // block_queries))
    dealt = codes.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )

    def search(there: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(there) and len(here):
            ids = there["id"].to_numpy()
            index = SegmentIndex(there["code"].to_numpy().view(np.uint64))
            for start in range(0, len(here), 2048):
                part = here.iloc[start : start + 2048]
                # One more than k, as a query may meet itself.
                q, c, d = index.search(part["code"].to_numpy().view(np.uint64), k + 1)
                met = pd.DataFrame({"query_id": part["id"].to_numpy()[q], "neighbour_id": ids[c], "distance": d.astype("int32")})
                met = met[met["query_id"] != met["neighbour_id"]].sort_values(["query_id", "distance", "neighbour_id"])
                parts.append(met.groupby("query_id", sort=False).head(k))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}).astype("int64")

    met = dealt.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInPandas(search, "query_id long, neighbour_id long, distance int")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes for every twentieth embedding, among all."""
    codes = sign_codes(table(spark, root, "embeddings")).select(F.col("vec_id").alias("id"), "code")
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0))
