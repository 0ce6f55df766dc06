"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import fresh_folder


def small_batches(spark: SparkSession) -> None:
    """Let tasks hand texts to Python 2 MB at a time, unless the session says otherwise.

    Spark's own 64 MB are held several times over by each running task."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Branches that use the result do not compute it again, and a lost executor
    costs a reread instead of a recomputation."""
    small_batches(df.sparkSession)
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a stream that is sorted by the integer column ``key`` into one table per value."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def hub_tasks(members: DataFrame, size: int) -> DataFrame:
    """Tasks in which each member of a component meets the component's hub.

    ``members`` has node, component, n (the size of the node) and hub (whether
    it is the hub). Components over ``size`` are split into blocks, one for each
    task, and the hub goes to all of them. Returns (node, task)."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / F.lit(size)).cast("int").alias("blocks"))
    everywhere = F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))
    own = F.array(F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int"))
    numbers = F.explode(F.when(F.col("hub"), everywhere).otherwise(own)).alias("number")
    return members.join(blocks, "component").select("node", "component", numbers).select("node", F.xxhash64("component", "number").alias("task"))


def apart_tasks(members: DataFrame, size: int) -> DataFrame:
    """Tasks in which members of a component meet two by two, unless they share a group.

    ``members`` has node, component, n (the size of the node) and settled: a
    number from 0 on for the group within which nothing is left to compare, or
    null. Blocks of about ``size`` meet in tasks of two. A component that is one
    settled group so needs none, and one with few members outside such a group
    about as many as it has blocks. Returns (node, task), a row for each task
    that a node goes to."""
    members = members.withColumn("settled", F.coalesce("settled", F.lit(-1)))
    groups = members.groupBy("component", "settled").agg(F.greatest(F.ceil(F.sum("n") / F.lit(size)), F.lit(1)).cast("int").alias("blocks"))
    numbered = groups.withColumn("number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = numbered.groupBy("component").agg(F.collect_list(F.struct("settled", "number")).alias("others"))
    own = F.struct("settled", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("number"))
    met = F.filter("others", lambda other: (F.col("settled") < 0) | (other["settled"] != F.col("settled")))
    pair = lambda other: F.xxhash64("component", F.least("own", other), F.greatest("own", other))
    return (
        members.join(groups, ["component", "settled"])
        .join(others, "component")
        .withColumn("own", own)
        .select("node", F.explode(F.transform(met, pair)).alias("task"))
    )
