"""Near-duplicate documents: tensored MinHash banding, confirmed on full shingle sets.

A document is the set of its five-word shingles. Two documents are linked when
their sets reach a given Jaccard similarity; linked documents, directly or
through others, form a group whose name is its smallest ``doc_id``.

1. Documents with equal sets are represented by the one with the smallest id.
2. Banding is tensored: instead of fresh minhashes for every table, two
   collections of ``bands`` short bands are computed once, and every pair of
   one band from each collection keys a table. ``bands ** 2`` tables cost only
   ``2 * bands`` bands of minhashes.
3. Within a table key, documents are sorted by a small sketch, and each run of
   neighbours with similar sketches is joined to its smallest document, so a
   key shared by very many documents costs a sort, never all its pairs. The
   joined documents form families that hold every probable link.
4. Each family is compared on full shingle sets, in blocks of bounded size.
   First every member meets the family's smallest document, which settles a
   large family of copies at a cost in proportion to its size. Then only members
   of groups that are still apart are compared two by two, so no link is lost.

With the default ten bands of three minhashes, two documents of similarity
0.85 share no table with a probability of about 0.00015, and less above it; at
0.8 it is about 0.0015.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.shingles import mixed, shingle_set
from furrow.llm.tables import apart_tasks, hub_tasks, runs_of, stored, table
from furrow.operators.graph import connected_components

WIDTH = 5
ROWS = 3
SKETCH = 32
# Of 32 four-bit minhashes, how many must agree for neighbours to join a
# family. Documents of similarity 0.85 agree in 27 on average and in fewer
# than 18 with a probability below 0.00001; at 0.8 it is below 0.0003.
AGREE = 18
# Shingles that one side of a comparison may hold in a task.
BLOCK_SHINGLES = 500_000

_NIBBLES = np.uint64(0x1111111111111111)


def _functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` 32-bit hash functions."""
    drawn = np.random.default_rng(20240229).integers(0, 2**31, (2, count, 1), dtype=np.uint32)
    return drawn[0] * np.uint32(2) + np.uint32(1), drawn[1] * np.uint32(2)


def _minhashes(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest 32-bit value of every hash function over the shingles."""
    best = np.full(len(a), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(shingles), 2048):
        values = (shingles[start : start + 2048] >> np.uint64(32)).astype(np.uint32) * a
        values += b
        np.minimum(best, values.min(axis=1), out=best)
    return best


def _signatures(bands: int):
    a, b = _functions(2 * bands * ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), WIDTH)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(_minhashes(found, a, b).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "version", "n_shingles", "set_key", "signature"],
            )

    return run


def _table_rows(bands: int):
    """A row per document and table: key, sketch in two halves, document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.uint64(16) ** np.arange(16, dtype=np.uint64)
        rows, columns = (x.ravel() for x in np.indices((bands, bands)))
        turns = (rows * 7 + columns * 3) % SKETCH
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                n = batch.num_rows
                values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(n, 2 * bands, ROWS).astype(np.uint64)
                bits = values.reshape(n, -1)[:, :SKETCH] & np.uint64(15)
                band = np.zeros((n, 2 * bands), dtype=np.uint64)
                for place in range(ROWS):
                    band = mixed(band + values[:, :, place] + np.uint64(1))
                band = mixed(band + np.arange(2 * bands, dtype=np.uint64))
                keys = mixed(band[:, rows] * np.uint64(3) + band[:, bands + columns])
                # Each table sorts by the sketch from another place on, so that
                # two documents parted by one differing minhash meet elsewhere.
                halves = np.empty((2, n, SKETCH), dtype=np.uint64)
                for turn in range(SKETCH):
                    turned = np.roll(bits, turn, axis=1)
                    halves[0, :, turn], halves[1, :, turn] = turned[:, :16] @ places, turned[:, 16:] @ places
                ids = np.repeat(batch.column("node").to_numpy(zero_copy_only=False), len(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.ravel().view(np.int64)) for x in (keys, halves[0][:, turns], halves[1][:, turns], ids)],
                    ["key", "high", "low", "node"],
                )

    return run


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each run of similar neighbours under one key to its smallest document.

    The smallest document of a large family is the same for most keys, so few
    distinct links remain."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "high", "low", "node")])
        if held is not None:
            now = np.concatenate([held, now], axis=1)
        held = now[:, -1:].copy()
        differing = np.zeros(now.shape[1] - 1, dtype=np.uint8)
        for half in (1, 2):
            x = (now[half, 1:] ^ now[half, :-1]).view(np.uint64)
            differing += np.bitwise_count((x | x >> np.uint64(1) | x >> np.uint64(2) | x >> np.uint64(3)) & _NIBBLES)
        apart = (now[0, 1:] != now[0, :-1]) | (differing > SKETCH - AGREE)
        starts = np.concatenate([[0], np.flatnonzero(apart) + 1])
        smallest = np.repeat(np.minimum.reduceat(now[3], starts), np.diff(np.append(starts, now.shape[1])))
        linked = smallest != now[3]
        pairs = np.unique(np.stack([smallest[linked], now[3][linked]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])


def gathered(links: DataFrame) -> DataFrame:
    """Fewer links (src < dst) that join the same documents: each document
    keeps the link to its smallest partner, which takes over its other
    partners. These are few and shared by many documents, so most of the links
    between them repeat. A document has at most one partner in each table."""
    nearest = F.min("src").over(Window.partitionBy("dst"))
    other = F.when(F.col("src") == F.col("nearest"), F.col("dst")).otherwise(F.col("src"))
    return links.distinct().withColumn("nearest", nearest).select(F.col("nearest").alias("src"), other.alias("dst")).distinct()


def confirmed_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions with ``100 * |a & b| >= percent * |a | b|`` that join
    all sets which such pairs connect; pairs already connected are left out."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, dense = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marked = np.zeros(len(values), dtype=bool)
    group = np.arange(len(order))
    found = []
    for i in range(len(order)):
        # A partner is at most 100 / percent times as large.
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, side="right"))
        rest = i + 1 + np.flatnonzero(group[i + 1 : end] != group[i])
        if not len(rest):
            continue
        own = dense[starts[i] : starts[i + 1]]
        marked[own] = True
        if len(rest) * 4 > end - i:
            common = np.add.reduceat(marked[dense[starts[i + 1] : starts[end]]], starts[i + 1 : end] - starts[i + 1], dtype=np.int64)[rest - i - 1]
        else:
            common = np.array([np.count_nonzero(marked[dense[starts[j] : starts[j + 1]]]) for j in rest])
        marked[own] = False
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((order[i], order[j]))
    return found


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in runs_of(batches, "task"):
            ids = members.column("node").to_pylist()
            links = confirmed_links([shingle_set(x.as_py(), WIDTH) for x in members.column("text")], percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())], ["src", "dst"]
            )

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, bands: int = 10, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles (distinct
    shingles), component_id (the smallest doc_id of its group), kept (whether
    the document is that one) and version (a hash of the text, which tells rows
    with the same doc_id apart).

    - A null text or one without words has no shingles and is linked with
      nothing; a text of fewer than five words is one shingle.
    - A row without doc_id cannot name a group: it links nothing, and comes
      back with a null component_id and kept true.
    - Rows that repeat a doc_id each get the group of their own text.
    - Other columns of ``docs`` are ignored, whatever their names.
    """
    text = F.col("text").cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    sets = stored(
        texts.mapInArrow(_signatures(bands), "doc_id long, version long, n_shingles long, set_key binary, signature binary"), "shingle-sets"
    )
    # Every distinct set is a node, represented by its smallest document.
    smallest = F.min(F.struct("doc_id", "version", "n_shingles", "signature")).alias("at")
    named = sets.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull()).groupBy("set_key").agg(smallest)
    first = stored(named.select("set_key", "at.*", F.monotonically_increasing_id().alias("node")), "distinct-sets")

    # Families of probable links.
    rows = first.select("node", "signature").mapInArrow(_table_rows(bands), "key long, high long, low long, node long")
    shuffled = rows.repartition("key").sortWithinPartitions("key", "high", "low", "node")
    families = connected_components(gathered(shuffled.mapInArrow(_families, "src long, dst long")))

    # Full comparison: with the smallest of the family, then between groups still apart.
    members = stored(
        texts.join(families.join(first.select("node", "doc_id", "version", F.col("n_shingles").alias("n")), "node"), ["doc_id", "version"])
        .dropDuplicates(["doc_id", "version"])
        .select("node", "component", "n", "text"),
        "families",
    )

    def compared(tasks: DataFrame) -> DataFrame:
        together = members.select("node", "text").join(tasks, "node").repartition("task").sortWithinPartitions("task", "node")
        return together.mapInArrow(_compare(percent), "src long, dst long")

    known = members.select("node", "component", "n")
    links = stored(compared(hub_tasks(known.withColumn("hub", F.col("node") == F.col("component")), block_shingles)), "links")
    groups = connected_components(links).withColumnRenamed("component", "group")
    grouped = known.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = grouped.groupBy("component", "group").agg(F.sum("n").alias("all"))
    whole = sizes.groupBy("component").agg((F.count(F.lit(1)) == 1).alias("whole"))
    # Small groups share blocks, in which their members are compared again.
    settled = F.when(F.col("whole") | (F.col("all") > block_shingles), F.col("group"))
    apart = grouped.join(sizes, ["component", "group"]).join(whole, "component").select("node", "component", "n", settled.alias("settled"))
    groups = connected_components(links.unionByName(compared(apart_tasks(apart, block_shingles))))

    labels = first.join(groups, "node", "left").select("set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    names = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(names, "component").select("set_key", "component_id")
    # Documents without shingles get a key of their own, so they do not meet in one task.
    own = F.concat(F.lit("doc "), F.coalesce(F.col("doc_id").cast("string"), F.lit("without id"))).cast("binary")
    alone = F.when(F.col("doc_id").isNull() | F.col("set_key").isNull(), own).otherwise(F.col("set_key"))
    group = F.coalesce("component_id", "doc_id")
    return (
        sets.select("doc_id", "version", "n_shingles", alone.alias("set_key"))
        .join(labels, "set_key", "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"), "version")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group, and survivor flag, of every document at a similarity of 0.85."""
    return near_duplicates(table(spark, root, "documents"))
