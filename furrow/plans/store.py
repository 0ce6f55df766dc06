"""Tables on plain parquet with atomic publication and incremental appends.

A table is a folder of immutable segments::

    <root>/<table>/<seq>-base/     a full replacement
    <root>/<table>/<seq>-append/   rows added after the latest base

Each segment is written by one Spark job. The job commit writes ``_SUCCESS``
only after every task's files are in place, so a segment without it is a
stopped write and readers ignore it. The live table is the newest committed
base plus every committed append after it: replacing a table or adding a
batch becomes visible all at once, a rerun after a stop writes its segment
again under a new number, and nothing is ever overwritten in place (Spark
cannot overwrite a path it is reading). Old segments stay until an operator
prunes them. One writer per table is assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.files import glob_parents, list_children, read_text, write_text

_SEGMENT = re.compile(r"^(\d{9})-(base|append)(?:-([A-Za-z0-9]+))?$")


@dataclass(frozen=True)
class Segment:
    seq: int
    kind: str
    path: str
    committed: bool
    token: str | None = None


@dataclass(frozen=True)
class TableStore:
    """Named tables under one root folder."""

    spark: SparkSession
    root: str

    def table_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def segments(self, name: str) -> list[Segment]:
        """All segment folders of a table, with whether each is committed.

        Two listing calls per table, however many segments it has.
        """
        base = self.table_path(name)
        committed = glob_parents(self.spark, f"{base}/*/_SUCCESS")
        out = []
        for child in list_children(self.spark, base):
            m = _SEGMENT.match(child)
            if not m:
                continue
            out.append(Segment(int(m.group(1)), m.group(2), f"{base}/{child}", child in committed, m.group(3)))
        return sorted(out, key=lambda s: s.seq)

    def live_segments(self, name: str) -> list[Segment]:
        committed = [s for s in self.segments(name) if s.committed]
        bases = [s for s in committed if s.kind == "base"]
        start = bases[-1].seq if bases else -1
        return [s for s in committed if s.seq >= start and (s.kind == "append" or s.seq == start)]

    def exists(self, name: str) -> bool:
        return bool(self.live_segments(name))

    def read(self, name: str) -> DataFrame | None:
        """The live table, or None when nothing has been committed yet."""
        live = self.live_segments(name)
        if not live:
            return None
        return self.spark.read.parquet(*[s.path for s in live])

    def _next_path(self, name: str, kind: str, token: str | None = None) -> str:
        segs = self.segments(name)
        seq = (segs[-1].seq + 1) if segs else 0
        suffix = f"-{token}" if token else ""
        return f"{self.table_path(name)}/{seq:09d}-{kind}{suffix}"

    def _write(
        self, df: DataFrame, name: str, kind: str, sort_by: list[str] | None, token: str | None = None
    ) -> str:
        path = self._next_path(name, kind, token)
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> str:
        """Publish ``df`` as the whole table, atomically."""
        return self._write(df, name, "base", sort_by)

    def append(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> str:
        """Publish ``df`` as one more batch of the table, atomically."""
        return self._write(df, name, "append", sort_by)

    def compact(self, name: str, sort_by: list[str] | None = None) -> str | None:
        """Publish the live table as one base segment (same rows, fewer files),
        so reads and mark lookups stay cheap after many daily appends."""
        df = self.read(name)
        return None if df is None else self.replace(df, name, sort_by)

    def append_once(self, df: DataFrame, name: str, token: str) -> str | None:
        """Append ``df`` unless a committed segment tagged ``token`` exists."""
        if any(s.committed and s.token == token for s in self.segments(name)):
            return None
        return self._write(df, name, "append", None, token)

    def column_max(self, name: str, label: str, expr) -> int | None:
        """Largest value of a long-valued expression over the live table.

        Segments never change once committed, so each segment's maximum is
        computed once and kept in a small ``_max_<label>`` file beside it; a
        daily run then reads only the segments added since. A missing file
        (a run stopped after the commit) is simply computed again.
        """
        best = None
        for seg in self.live_segments(name):
            stat = f"{seg.path}/_max_{label}"
            text = read_text(self.spark, stat)
            if text is None:
                value = self.spark.read.parquet(seg.path).agg(F.max(expr)).first()[0]
                text = "" if value is None else str(int(value))
                write_text(self.spark, stat, text)
            if text:
                best = int(text) if best is None else max(best, int(text))
        return best

    def row_count(self, name: str) -> DataFrame:
        """One row (table_name, row_count), computed by Spark from the table."""
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([(name, 0)], "table_name string, row_count bigint")
        return df.groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("long").alias("row_count")
        )


def upsert(current: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` plus rows of ``current`` whose key matches no batch row.

    Every copy of a matched key goes; repeated batch rows all stay. Keys are
    compared with ``=``, so a NULL key part never matches and such rows stay.
    """
    if current is None:
        return batch
    batch_keys = batch.select(*[F.col(k).alias(f"_batch_{k}") for k in keys])
    cond = [current[k] == batch_keys[f"_batch_{k}"] for k in keys]
    kept = current.join(batch_keys, cond, "left_anti")
    return batch.unionByName(kept.select(*batch.columns))


def merge_upsert(store: TableStore, name: str, batch: DataFrame, keys: list[str]) -> str:
    """Upsert ``batch`` into table ``name`` and publish the result as a new base."""
    return store.replace(upsert(store.read(name), batch, keys), name)
