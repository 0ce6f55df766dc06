"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words. It is removed when an earlier line, by doc_id
and then by place in the document, reaches a given Jaccard similarity. This is
an exact set-similarity join:

1. Equal sets are represented by their first line.
2. The words of a set are ordered from rare to frequent. Two similar sets must
   share one of their first few words (the prefix), so only sets that meet on
   such a word are compared, and of those only pairs that pass the length,
   position and bitmap bounds, none of which loses a match.
3. Lines joined by such pairs form families. Families are split into blocks
   that meet two by two in tasks of bounded size, where the Jaccard similarity
   is verified on the full sets.

Word frequencies are counted over the whole corpus in ``BUCKETS`` hash
buckets, which keeps the order small enough to hand to every task. Any fixed
order gives the same result; a good one only saves comparisons.

Short sets can only match equal ones (at 90%, sets of under nine words), so
they take part in the first step alone. Writing without spaces counts as one
word, so such lines are removed when they are equal, not when they are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.shingles import distinct, located_words, mixed, word_hashes
from furrow.llm.tables import apart_tasks, runs_of, stored, table
from furrow.operators.graph import connected_components

BUCKETS = 1 << 16
BLOCK_WORDS = 500_000
# Short texts are read together, up to so many bytes.
TOGETHER = 1 << 17
_BUCKET_SHIFT = np.uint64(48)
_ONE, _SIX_BITS = np.uint64(1), np.uint64(63)


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about ``TOGETHER`` bytes, to be read as one text, with
    the place of each group's first text."""
    start, held, size = 0, [], 0
    for text in batch.column("text"):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= TOGETHER:
            yield start, held
            start, held, size = start + len(held), [], 0
    if held:
        yield start, held


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, texts in _joined(batch):
            counts += np.bincount((mixed(word_hashes(b"\n".join(texts))) >> _BUCKET_SHIFT).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _line_sets(text: bytes, counts: np.ndarray, percent: int, min_words: int) -> tuple[np.ndarray, ...] | None:
    """Per line with enough words: number, key, size, bitmap, prefix length;
    and the prefix words of all lines in one array. Half of each word's hash
    is enough there: words that share it only add a comparison."""
    words, starts = located_words(text)
    if len(words) < min_words:
        return None
    words = mixed(words)
    number = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), starts)
    # By line, then from rare to frequent; equal words end up side by side.
    order = np.lexsort((words, counts[(words >> _BUCKET_SHIFT).astype(np.int64)], number))
    words, number = words[order], number[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (number[1:] != number[:-1])
    words, number = words[new], number[new]
    sizes = np.bincount(number)
    enough = (sizes >= min_words)[number]
    words, number = words[enough], number[enough]
    if not len(words):
        return None
    first = np.concatenate([[0], np.flatnonzero(number[1:] != number[:-1]) + 1])
    lines = number[first]
    sizes = sizes[lines]
    # One more word than n leaves a similarity of n / (n + 1) at most. Sets for
    # which that is too little match no other set and need no prefix.
    prefix = np.where(sizes * (100 - percent) < percent, 0, sizes + (-percent * sizes) // 100 + 1)
    place = np.arange(len(words)) - np.repeat(first, sizes)
    # Each word flips one of 128 bits, held in two columns.
    flipped, upper = _ONE << (words & _SIX_BITS), (words >> np.uint64(6) & _ONE).astype(bool)
    bits = np.stack([np.bitwise_xor.reduceat(np.where(half, flipped, np.uint64(0)), first) for half in (upper, ~upper)], axis=1)
    key = np.add.reduceat(mixed(words + np.repeat(sizes, sizes).astype(np.uint64)), first)
    return lines, key, sizes, bits, prefix, words[place < np.repeat(prefix, sizes)].astype(np.uint32)


def _described(counts: np.ndarray, percent: int, min_words: int):
    """A row per line: its set as a key, size, bitmap and rarest words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "version")], axis=1)
            ids, found = [], []
            for start, texts in _joined(batch):
                if (lines := _line_sets(b"\n".join(texts), counts, percent, min_words)) is not None:
                    firsts = np.concatenate([[0], np.cumsum([x.count(b"\n") + 1 for x in texts])])
                    text = np.searchsorted(firsts, lines[0], side="right") - 1
                    ids.append(rows[start + text])
                    found.append((lines[0] - firsts[text], *lines[1:]))
            if not found:
                continue
            number, key, size, bits, prefix, words = (np.concatenate(x) for x in zip(*found))
            ends = np.concatenate([[0], np.cumsum(prefix * 4)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, np.concatenate(ids).T.copy()), pa.array(number.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(size.astype(np.int32)),
                 *[pa.array(half.copy().view(np.int64)) for half in bits.T], pa.Array.from_buffers(pa.binary(), len(prefix), [None, pa.py_buffer(ends), pa.py_buffer(words)])],
                ["doc_id", "version", "line", "set_key", "size", "high", "low", "prefix"],
            )

    return run


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of each prefix; extent holds the set's size in its
    upper half and the word's place in its lower half."""
    for batch in batches:
        words = batch.column("prefix").to_pylist()
        lengths = np.array([len(x) // 4 for x in words], dtype=np.int64)
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        repeated = [np.repeat(batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64), lengths) for c in ("size", "set_key", "high", "low")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(b"".join(words), np.int32)), pa.array((repeated[0] << 32) + place), *map(pa.array, repeated[1:])],
            ["word", "extent", "set_key", "high", "low"],
        )


def _families(percent: int):
    """Links between sets that share a prefix word and pass all bounds.

    Rows come sorted by word and size, so the partners of a set follow it
    directly; each further distance is checked for all sets at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("word", "extent", "set_key", "high", "low")])
            if held is not None:
                now = np.concatenate([held, now], axis=1)
            word, extent, key = now[:3]
            size, place, bits = extent >> 32, extent & 0xFFFFFFFF, now[3:].view(np.uint64)
            root = np.arange(len(word))
            left, distance = root[:-1], 1
            while len(left):
                right = left + distance
                near = (word[left] == word[right]) & (size[right] * percent <= size[left] * 100)
                left, right = left[near], right[near]
                both = size[left] + size[right]
                rest = np.minimum(size[left] - place[left], size[right] - place[right]) + np.minimum(place[left], place[right])
                differing = np.bitwise_count(bits[:, left] ^ bits[:, right]).sum(axis=0, dtype=np.int64)
                # |a & b| >= percent / (100 + percent) * (|a| + |b|), and so the
                # sets differ in at most (100 - percent) / (100 + percent) of both.
                fits = (rest * (100 + percent) >= percent * both) & (differing * (100 + percent) <= (100 - percent) * both)
                a, b = left[fits], right[fits]
                while len(a):
                    ra, rb = root[a], root[b]
                    apart = ra != rb
                    a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                    np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
                    while (further := root[root]).tobytes() != root.tobytes():
                        root = further
                distance += 1
                left = left[left + distance < len(word)]
            linked = key[root] != key
            pairs = np.unique(np.stack([key[root][linked], key[linked]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])
            held = now[:, (word == word[-1]) & (size * 100 >= size[-1] * percent)]

    return run


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word sets of the lines that go to a task."""
    for batch in batches:
        rows = []
        for doc_id, version, text, wanted in zip(*(batch.column(c) for c in ("_doc", "_version")), batch.column("text").cast(pa.binary()), batch.column("wanted")):
            lines, held = text.as_py().split(b"\n"), {}
            for x in wanted.as_py():
                if x["line"] not in held:
                    held[x["line"]] = distinct(mixed(word_hashes(lines[x["line"]]))).tobytes()
                rows.append((x["task"], doc_id.as_py(), version.as_py(), x["line"], x["set_key"], held[x["line"]]))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["task", "doc_id", "version", "line", "set_key", "words"])


def later_matches(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets reach the similarity with a set before them in the list."""
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    values, dense = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(dense, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), dtype=bool)
    matched = np.zeros(len(sets), dtype=bool)
    for i, own in enumerate(parts):
        later = i + 1 + np.flatnonzero(~matched[i + 1 :])
        later = later[(sizes[later] * 100 >= sizes[i] * percent) & (sizes[later] * percent <= sizes[i] * 100)]
        if not len(later):
            continue
        marked[own] = True
        starts = np.concatenate([[0], np.cumsum(sizes[later])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([parts[j] for j in later])], starts, dtype=np.int64)
        marked[own] = False
        matched[later[100 * common >= percent * (sizes[i] + sizes[later] - common)]] = True
    return matched


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in runs_of(batches, "task"):
            matched = later_matches([np.frombuffer(x.as_py(), np.uint64) for x in members.column("words")], percent)
            yield pa.RecordBatch.from_arrays([members.column("set_key").combine_chunks().filter(pa.array(matched))], ["set_key"])

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with an id, with _doc and _version, a hash of the text that tells rows with one id apart."""
    return docs.where(F.col("doc_id").isNotNull()).withColumns({"_doc": F.col("doc_id").cast("long"), "_version": F.xxhash64(F.col("text").cast("binary"))})


def repeated_lines(docs: DataFrame, percent: int = 90, min_words: int = 1, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, version, lines): the numbers, from 0, of the lines to remove
    from each document; version is a hash of its text.

    Lines are split at line feeds and compared by their distinct words, with A
    to Z lower-cased. Lines without words, and those of fewer than ``min_words``
    distinct ones, are left alone. Rows without doc_id are not compared.
    Different texts with one doc_id are documents of their own, in an order by
    their hashes; rows that repeat both count as one document, so a repeated
    row does not remove itself.
    """
    texts = _keyed(docs).where(F.col("text").isNotNull()).select(F.col("_doc").alias("doc_id"), F.col("_version").alias("version"), F.col("text").cast("binary").alias("text"))
    # At most BUCKETS rows, whatever the corpus holds.
    found = texts.select("text").mapInArrow(_count_words, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()

    lines = stored(
        texts.mapInArrow(
            _described(counts, percent, min_words), "doc_id long, version long, line int, set_key long, size int, high long, low long, prefix binary"
        ),
        "lines",
    )
    place = ["doc_id", "version", "line"]
    told = [*place, "size", "high", "low", "prefix"]
    smallest = [F.min(F.struct(*told)).alias("at"), F.count(F.lit(1)).alias("uses")]
    first = stored(lines.groupBy("set_key").agg(*smallest).select("set_key", "uses", *[f"at.{c}" for c in told]), "first-lines")

    prefixes = first.mapInArrow(_prefix_rows, "word int, extent long, set_key long, high long, low long")
    links = prefixes.repartition("word").sortWithinPartitions("word", "extent", "set_key").mapInArrow(_families(percent), "src long, dst long")
    families = connected_components(links)

    members = families.join(first.select(F.col("set_key").alias("node"), F.col("size").alias("n")), "node")
    tasks = apart_tasks(members.withColumn("settled", F.lit(None).cast("long")), block_words).withColumnRenamed("node", "set_key")
    wanted = tasks.join(first.select("set_key", *place), "set_key").groupBy("doc_id", "version").agg(F.collect_list(F.struct("task", "line", "set_key")).alias("wanted"))
    # The whole rows are joined and handed on, so that a later join by document reuses this shuffle.
    compared = (
        _keyed(docs).join(wanted.withColumnsRenamed({"doc_id": "_doc", "version": "_version"}), ["_doc", "_version"])
        # A repeated row would match its own lines.
        .dropDuplicates(["_doc", "_version"])
        .mapInArrow(_wanted_lines, "task long, doc_id long, version long, line int, set_key long, words binary")
        .repartition("task")
        .sortWithinPartitions("task", *place)
    )
    matched = compared.select("task", "set_key", "words").mapInArrow(_verify(percent), "set_key long").distinct().withColumn("matched", F.lit(True))

    verdicts = first.join(matched, "set_key", "left").where("matched or uses > 1").select("set_key", F.struct(*place).alias("first"), "matched")
    return (
        lines.select("set_key", *place)
        .join(verdicts, "set_key")
        .where(F.col("matched") | (F.struct(*place) != F.col("first")))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def without_repeated_lines(docs: DataFrame, percent: int = 90, min_words: int = 1) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and
    removed_lines, how many went.

    All rows and columns come back; a null text stays null, and a text whose
    lines all repeat earlier ones becomes empty. A column of ``docs`` named
    removed_lines is replaced.
    """
    removed = repeated_lines(docs, percent, min_words).toDF("_doc", "_version", "_lines")
    # An array of one holds the lines, so that each text is split once.
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lines")
    left = F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.transform(places(lines), lambda i: F.get(lines, i)))
    docs = docs.drop("removed_lines")
    unnamed = docs.where(F.col("doc_id").isNull()).withColumn("_lines", F.lit(None).cast("array<int>"))
    return (
        _keyed(docs).join(removed, ["_doc", "_version"], "left").drop("_doc", "_version")
        .unionByName(unnamed)
        .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left[0], "\n")))
        .withColumn("removed_lines", F.coalesce(F.size("_lines"), F.lit(0)))
        .drop("_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return without_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
