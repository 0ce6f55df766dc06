"""The raw layer: one parquet dataset per feed, one ``dump_date`` per daily dump.

A feed lives at ``<root>/<table>.parquet``. That path may be a single parquet
file carrying a ``dump_date`` column or a folder partitioned by
``dump_date=YYYY-MM-DD`` as the loaders write it; Spark reads both the same
way, and a filter on ``dump_date`` becomes a partition filter on the folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schemas import SignalCatalog

# Feed name -> raw table name.
FEED_TABLES = {
    "claas": "claas_dump",
    "wialon": "wialon_dump",
    "fendt_signals": "fendt_signals",
    "fendt_gps": "fendt_gps",
}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lookback_window(as_of: str | dt.date, n: int = 3) -> tuple[dt.date, dt.date]:
    """Dump days ``as_of - n`` through ``as_of``, both included (n + 1 days)."""
    end = as_date(as_of)
    return end - dt.timedelta(days=n), end


def scan_all_dumps(raw: DataFrame) -> DataFrame:
    """Every daily dump of a feed, unioned without dedup (full refresh)."""
    return raw


def scan_recent_dumps(raw: DataFrame, as_of: str | dt.date, n: int = 3) -> DataFrame:
    """Dumps dated ``as_of - n`` through ``as_of`` inclusive (a normal run)."""
    start, end = lookback_window(as_of, n)
    return raw.where(F.col("dump_date").between(F.lit(start), F.lit(end)))


def dumps_up_to(raw: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Dumps dated ``last_day`` or earlier: the history as it stood that day."""
    return raw.where(F.col("dump_date") <= F.lit(as_date(last_day)))


@dataclass(frozen=True)
class RawLayer:
    """Typed access to the raw feeds, the id mapping and the signal catalog."""

    spark: SparkSession
    root: str

    def feed(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.root, FEED_TABLES[feed])

    @property
    def claas(self) -> DataFrame:
        return self.feed("claas")

    @property
    def wialon(self) -> DataFrame:
        return self.feed("wialon")

    @property
    def fendt_signals(self) -> DataFrame:
        return self.feed("fendt_signals")

    @property
    def fendt_gps(self) -> DataFrame:
        return self.feed("fendt_gps")

    @property
    def mapping(self) -> DataFrame:
        return read_table(self.spark, self.root, "wialon_mapping")

    def catalog(self) -> SignalCatalog:
        """The signal catalog, read once per raw layer (it defines output columns)."""
        cached = self.__dict__.get("_catalog")
        if cached is None:
            cached = SignalCatalog.from_frame(read_table(self.spark, self.root, "signal_catalog"))
            object.__setattr__(self, "_catalog", cached)
        return cached


# Temp view name of each feed's raw view.
RAW_VIEWS = {
    "claas": "raw_claas_dump",
    "wialon": "raw_wialon_dump",
    "fendt_signals": "raw_fendt_data_partitioned",
    "fendt_gps": "raw_fendt_gps",
}


def register_raw_views(raw: RawLayer, as_of: str | dt.date | None = None, n: int = 3) -> dict[str, DataFrame]:
    """Offer each feed's dumps as a named view and return the views by feed:
    the lookback window of a normal run, or every dump without ``as_of``."""
    for feed, view in RAW_VIEWS.items():
        dumps = raw.feed(feed)
        if as_of is not None:
            dumps = scan_recent_dumps(dumps, as_of, n)
        dumps.createOrReplaceTempView(view)
    return {feed: raw.spark.table(view) for feed, view in RAW_VIEWS.items()}


def raw_view_spans(raw: RawLayer, as_of: str | dt.date, n: int = 3) -> DataFrame:
    """Records and dump days that each view shows in a normal run and in a full refresh."""
    parts = []
    for mode, day in (("normal", as_of), ("full", None)):
        for feed, dumps in register_raw_views(raw, day, n).items():
            parts.append(
                dumps.agg(F.count(F.lit(1)).alias("records"), F.min("dump_date").alias("first_dump"), F.max("dump_date").alias("last_dump"))
                .select(F.lit(mode).alias("mode"), F.lit(RAW_VIEWS[feed]).alias("view_name"), "records", "first_dump", "last_dump")
            )
    return reduce(DataFrame.unionByName, parts)
