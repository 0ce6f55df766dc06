"""Pack tokenized documents into training sequences of a fixed length.

Pattern packing: a pattern is a short list of piece lengths that fills a
sequence exactly. How often to use each pattern is a non-negative least-squares
fit to the histogram of piece lengths, which has at most ``limit`` entries
however large the corpus is. The fit is rounded down to what the histogram
holds, and the pieces left over are packed best-fit, longest first, again on
counts. Spark then numbers the pieces of each length and looks up where each
number goes, so no task or driver ever holds the pieces themselves.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored, table

END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024
# Blocks in which pieces of one length are numbered apart from each other.
BLOCKS = 4096

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextTokenizer:
    """Token ids of a byte-level BPE tokenizers file. Special tokens spelled out
    in a text are read as such, or with ``special=False`` as ordinary text.

    The vocabulary is handed to tiktoken, which gives the same ids several
    times faster. Its pattern matcher recurses over long white space, so texts
    with such runs go to the tokenizers library, and so do those with special tokens."""

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    RUN = 1000

    def __init__(self, path: str, special: bool = True):
        import tiktoken

        self._path, self._special, self._tokenizer = path, special, None
        alphabet = _byte_alphabet()
        slow = self._slow()
        added = {x.content for x in slow.get_added_tokens_decoder().values()}
        ranks = {bytes(alphabet[c] for c in word): i for word, i in slow.get_vocab().items() if word not in added}
        # Few texts need it again.
        self._tokenizer = None
        self._fast = tiktoken.Encoding("vocabulary", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._for_slow = re.compile("|".join([r"\s{%d}" % self.RUN, *(map(re.escape, added) if special else [])]))

    def _slow(self):
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(self._path)
            self._tokenizer.encode_special_tokens = not self._special
        return self._tokenizer

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._for_slow.search(text):
            found = self._slow().encode(text, add_special_tokens=False).ids
        else:
            found = self._fast.encode_ordinary(text)
        return np.array(found, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _tokenizer(path: str, special: bool) -> TextTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return TextTokenizer(path, special)


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_LENGTH, with_ids: bool = False, special: bool = True) -> DataFrame:
    """Token pieces of at most ``limit`` ids, one row each: doc_id, piece (from
    0), start (ids of the document before it), length, ids_crc32 and, with
    ``with_ids``, the ids themselves as little-endian unsigned 32-bit integers.

    Every document ends with the id 2; a null or empty text is that id alone.
    Only documents over ``limit`` are cut: the first piece takes the remainder
    and all others are full. ``tokenizer`` is the path of a tokenizers file
    that every executor can read; without ``special``, its special tokens are
    ordinary text where a document spells them out.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer, special)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.ids(text.as_py() or "") + end
                count = len(ids) // 4
                cuts = [0, *range(count % limit or limit, count + 1, limit)] if count > limit else [0, count]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), *([part] if with_ids else [])))
            columns = list(zip(*rows)) or [[]] * (6 if with_ids else 5)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + ", ids binary" * with_ids)


def _patterns(lengths: np.ndarray, limit: int) -> list[tuple[int, ...]]:
    """Lists of two to five present lengths that fill a sequence exactly."""
    present = set(lengths.tolist())
    found = set()
    for a in present:
        rest = limit - a
        for parts in (1, 2, 3, 4):
            for share in (1.0,) if parts == 1 else (0.5, 0.65, 0.8) if parts == 2 else (0.4, 0.6):
                others, left = [], rest
                for k in range(parts - 1, 0, -1):
                    others.append(max(1, round(left * (share if k > 1 or parts == 2 else 0.5))))
                    left -= others[-1]
                pattern = tuple(sorted([a, *others, left], reverse=True))
                if left > 0 and present.issuperset(pattern):
                    found.add(pattern)
    return sorted(found)


def _fitted(counts: np.ndarray, patterns: list[tuple[int, ...]], rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts x that minimise |uses @ x - counts|, by
    accelerated projected gradient steps."""
    uses = np.zeros((len(counts), len(patterns)), dtype=np.float32)
    for column, pattern in enumerate(patterns):
        for length in pattern:
            uses[length, column] += 1
    scale = float(counts.max())
    target = (counts / scale).astype(np.float32)
    probe = np.ones(len(patterns), dtype=np.float32)
    for _ in range(20):
        probe = uses.T @ (uses @ probe)
        probe /= np.linalg.norm(probe)
    step = 0.95 / np.linalg.norm(uses.T @ (uses @ probe))
    x = ahead = np.zeros(len(patterns), dtype=np.float32)
    t = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * (uses.T @ (uses @ ahead - target)))
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, x, t = new + ((t - 1) / t_new) * (new - x), new, t_new
    return x.astype(np.float64) * scale


def packing_plan(histogram: dict[int, int], limit: int = SEQUENCE_LENGTH) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, piece lengths) of sequences that use every counted piece once.

    With few pieces, patterns that occur once can leave an awkward rest. The
    fit then counts only from two repeats on, if that takes fewer sequences."""
    counts = np.zeros(limit + 1, dtype=np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plans = [_plan(counts.copy(), limit, least) for least in (1, 2)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(left: np.ndarray, limit: int, least: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fitted patterns with at least ``least`` repeats, then the rest by best fit."""
    plan = [(int(left[limit]), (limit,))] if left[limit] else []
    left[limit] = 0
    patterns = _patterns(np.flatnonzero(left), limit)
    if patterns:
        repeats = _fitted(left, patterns)
        for i in np.argsort(-repeats, kind="stable"):
            used = np.bincount(patterns[i], minlength=limit + 1)
            held = used > 0
            times = min(int(repeats[i]), int((left[held] // used[held]).min()))
            if times >= least:
                left -= times * used
                plan.append((times, patterns[i]))
    while left.any():
        # Best fit, longest first: the sequence that starts with the longest
        # piece left, repeated for as long as its lengths last.
        room, free, pattern = limit, left.copy(), []
        while room and free[: room + 1].any():
            length = int(np.flatnonzero(free[: room + 1])[-1])
            times = min(int(free[length]), room // length)
            pattern += [length] * times
            free[length] -= times
            room -= times * length
        used = np.bincount(pattern, minlength=limit + 1)
        held = used > 0
        times = int((left[held] // used[held]).min())
        left -= times * used
        plan.append((times, tuple(pattern)))
    return plan


def packed(pieces: DataFrame, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (doc_id, piece,
    length, and any other columns except these two).

    Lengths are between 1 and ``limit``. The pieces of a sequence follow each
    other without gaps from offset 0. An empty table gives an empty one. Rows
    that repeat a document and piece each get a place of their own.
    """
    spark = pieces.sparkSession
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BLOCKS)).cast("int")
    pieces = stored(pieces.withColumn("_block", block), "pieces")
    counts = stored(pieces.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    taken: dict[int, int] = {}
    places, sequences = [], 0
    for times, pattern in packing_plan(histogram, limit):
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            places.append((length, first, first + times, sequences - first, offset))
            taken[length] = first + times
            offset += length
        sequences += times
    # At most one row for each place in a pattern: bounded by the sequence
    # length, not by the corpus.
    plan = spark.createDataFrame(places, "length long, _first long, _end long, _shift long, offset long")

    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    numbered = (
        pieces.withColumn("_rank", F.row_number().over(within))
        .join(starts, ["length", "_block"])
        .withColumn("_number", F.col("_start") + F.col("_rank") - 1)
    )
    here = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    return (
        numbered.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & here)
        .withColumn("sequence_id", F.col("_number") + F.col("_shift"))
        .select(*[c for c in pieces.columns if c != "_block"], "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that
    the environment variable TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(tokenized_pieces(table(spark, root, "documents"), path))
