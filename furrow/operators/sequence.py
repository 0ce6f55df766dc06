"""Ordered per-key sequences without putting one key's history in one task.

Run detection, previous fixes, alert episodes and idle intervals all need, for
every row, the row just before it in a key's time order. A plain
``Window.partitionBy(key)`` sorts each key's whole history in a single task,
so one busy vehicle holding a large share of all rows would become one huge
task. :func:`sequence` instead sorts within (key, bucket), where buckets are
coarse slices of the order (a UTC day of event time), and stitches bucket
boundaries through a per-bucket summary of at most two rows per bucket:

1. One window pass over (key, bucket): row number, bucket size, previous row's
   values and a running count of session starts seen inside the bucket.
2. First and last row of every bucket (a filter, then a tiny aggregate).
3. A window over that summary per key, ordered by bucket: the previous
   bucket's last row, whether each bucket's first row starts a session, and
   prefix sums of row and session counts.
4. The summary joined back on (key, bucket), which the rows are already
   partitioned by, so only the small side moves.

A bucket holds one key's rows of one day, which the sampling rate bounds, no
matter how much history or how many keys the table holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorts before every real bucket value; stands for a NULL bucket.
_NULL_BUCKET = -(2**62)

KEY = "_seq_key"

Starts = Callable[[dict[str, Column], dict[str, Column]], Column]


def _key_text(key: str) -> Column:
    """A non-NULL text form of the key, so NULL keys form one group of their own."""
    return F.coalesce(F.concat(F.lit("v"), F.col(key).cast("string")), F.lit("n"))


def sequence(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    buckets: Sequence[Column],
    carry: Sequence[str],
    starts: Starts | None = None,
) -> DataFrame:
    """Attach ordinal, previous-row values and session numbers to each row.

    ``order`` sorts rows within a key; ``buckets`` are long-valued expressions
    that never decrease along that order (NULL sorting first). ``carry`` names
    columns whose previous-row values are wanted, as ``prev_<name>``.
    ``starts(cur, prev)`` says whether a row opens a new session given its own
    and its predecessor's carried values; the first row of a key always does.

    Added columns: ``seq`` (1-based position in the key's order),
    ``prev_<c>``, and with ``starts``: ``is_start``, ``session`` (1-based
    session number in order) and ``sessions`` (the key's session count).
    """
    bnames = [f"_seq_b{i}" for i in range(len(buckets))]
    part = [KEY, *bnames]
    out_cols = list(df.columns)

    rows = df.withColumn(KEY, _key_text(key))
    for name, b in zip(bnames, buckets):
        rows = rows.withColumn(name, F.coalesce(b.cast("long"), F.lit(_NULL_BUCKET)))

    w = Window.partitionBy(*part).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(w))
    if starts is not None:
        cur = {c: F.col(c) for c in carry}
        prev = {c: F.col(f"_lag_{c}") for c in carry}
        local = F.when(F.col("_rn") > 1, starts(cur, prev)).otherwise(F.lit(False))
        rows = rows.withColumn("_lstart", local.cast("long"))
        rows = rows.withColumn("_lstarts", F.sum("_lstart").over(upto))

    edges = rows.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_n")))
    # The whole row, so that the summary needs the same columns as the rows
    # and both read one shuffle.
    carried = F.struct(*[F.col(c) for c in out_cols])
    aggs = [
        F.max("_n").alias("_bn"),
        F.max_by(carried, F.col("_rn")).alias("_blast"),
        F.min_by(carried, F.col("_rn")).alias("_bfirst"),
    ]
    if starts is not None:
        aggs.append(F.max("_lstarts").alias("_bstarts"))
    summary = edges.groupBy(*part).agg(*aggs)

    wb = Window.partitionBy(KEY).orderBy(*bnames)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    everything = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.withColumn("_has_prev", F.lag("_bn").over(wb).isNotNull())
    for c in carry:
        summary = summary.withColumn(f"_bprev_{c}", F.lag(F.col("_blast")[c]).over(wb))
    summary = summary.withColumn(
        "_bseq_base", F.coalesce(F.sum("_bn").over(before), F.lit(0)).cast("long")
    )
    keep = [*part, "_bseq_base", *[f"_bprev_{c}" for c in carry]]
    if starts is not None:
        first = {c: F.col("_bfirst")[c] for c in carry}
        prev_last = {c: F.col(f"_bprev_{c}") for c in carry}
        first_new = F.when(~F.col("_has_prev"), F.lit(True)).otherwise(starts(first, prev_last))
        summary = summary.withColumn("_bfirst_new", first_new.cast("long"))
        per_bucket = F.col("_bfirst_new") + F.col("_bstarts")
        summary = summary.withColumn(
            "_bgroup_base", F.coalesce(F.sum(per_bucket).over(before), F.lit(0)).cast("long")
        ).withColumn("_btotal", F.sum(per_bucket).over(everything).cast("long"))
        keep += ["_bfirst_new", "_bgroup_base", "_btotal"]

    joined = rows.join(summary.select(*keep), part, "inner")
    first_row = F.col("_rn") == 1
    result = [F.col(c) for c in out_cols]
    result.append((F.col("_bseq_base") + F.col("_rn")).alias("seq"))
    for c in carry:
        result.append(
            F.when(first_row, F.col(f"_bprev_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        )
    if starts is not None:
        result.append(
            F.when(first_row, F.col("_bfirst_new") == 1)
            .otherwise(F.col("_lstart") == 1)
            .alias("is_start")
        )
        result.append(
            (F.col("_bgroup_base") + F.col("_bfirst_new") + F.col("_lstarts")).alias("session")
        )
        result.append(F.col("_btotal").alias("sessions"))
    result.append(F.col(KEY))
    return joined.select(*result)


def day_bucket(epoch_seconds: Column) -> Column:
    """UTC day number of an epoch-seconds column (NULL stays NULL)."""
    return F.floor(epoch_seconds / F.lit(86400))


def gap_starts(time_col: str, gap_s: int) -> Starts:
    """A session starts when the gap exceeds ``gap_s`` or either time is NULL."""

    def starts(cur: dict[str, Column], prev: dict[str, Column]) -> Column:
        t, p = cur[time_col], prev[time_col]
        return t.isNull() | p.isNull() | ((t - p) > F.lit(gap_s))

    return starts
