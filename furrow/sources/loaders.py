"""Daily dump loaders: files in a landing folder -> one raw partition per day.

Dumps arrive as ``<prefix>_<YYYY-MM-DD>.<ext>`` (a single file, or a folder of
part files with that name). Each is read with an explicit schema and stored as
the ``dump_date=<day>`` partition of the feed's raw dataset
``<raw_root>/<table>.parquet``:

- Claas CSV: the declared 19-column schema bound by position, header skipped.
- Tracker CSV: bound by header name (column order changes between days),
  every column read as text and cast to its declared type.
- Fendt signal and GPS JSON: one document per line with the nested schema;
  a malformed line fails the load instead of being dropped.

Loading a day replaces that day only. :func:`load_dumps` loads many days in
one job with dynamic partition overwrite; :func:`reload_day` replaces one day
explicitly, which also empties it when the new file has no rows (dynamic
overwrite would leave an empty day's old rows in place).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.files import list_children
from furrow.schemas import (
    CLAAS_CSV_SCHEMA,
    FENDT_GPS_SCHEMA,
    FENDT_SIGNALS_SCHEMA,
    MAPPING_SCHEMA,
    WIALON_RAW_COLUMNS,
)
from furrow.sources.raw import as_date, table_path

_CSV_TEXT = {
    "header": True,
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_claas_csv(spark: SparkSession, path: str) -> DataFrame:
    """Claas dump with the declared schema, bound by position."""
    return spark.read.options(**_CSV_TEXT).option("enforceSchema", True).schema(CLAAS_CSV_SCHEMA).csv(path)


def load_wialon_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tracker dump bound by header name and cast to the declared types.

    Reading as text first makes every day's types the same, whatever the
    file looks like (``12`` and ``12.0`` both become the double 12.0), and a
    column missing from a file comes out NULL instead of shifting others.
    """
    text = spark.read.options(**_CSV_TEXT).option("inferSchema", False).csv(path)
    present = set(text.columns)
    return text.select(
        *[
            (F.col(f"`{name}`") if name in present else F.lit(None)).cast(typ).alias(name)
            for name, typ in WIALON_RAW_COLUMNS
        ]
    )


def load_fendt_signals_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FENDT_SIGNALS_SCHEMA).option("mode", "FAILFAST").json(path)


def load_fendt_gps_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FENDT_GPS_SCHEMA).option("mode", "FAILFAST").json(path)


def load_vehicle_mapping(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept id mapping: ids stay text, blank ids become NULL."""
    return spark.read.options(**_CSV_TEXT).schema(MAPPING_SCHEMA).csv(path)


@dataclass(frozen=True)
class DumpFeed:
    """How one feed's daily dumps are named, read and stored."""

    prefix: str
    extension: str
    table: str
    reader: object
    # Files bound by their own header must be read one at a time: a read of
    # several CSV files names the columns after the first file's header.
    one_file_per_read: bool = False

    def pattern(self) -> re.Pattern[str]:
        return re.compile(rf"^{re.escape(self.prefix)}_(\d{{4}}-\d{{2}}-\d{{2}})\.{self.extension}$")


FEEDS = {
    "claas": DumpFeed("claas_dump", "csv", "claas_dump", load_claas_csv),
    "wialon": DumpFeed("wialon_dump", "csv", "wialon_dump", load_wialon_csv, one_file_per_read=True),
    "fendt_signals": DumpFeed(
        "fendt_data_partitioned", "json", "fendt_signals", load_fendt_signals_json
    ),
    "fendt_gps": DumpFeed("fendt_gps", "json", "fendt_gps", load_fendt_gps_json),
}


def landing_files(spark: SparkSession, landing: str, feed: str) -> dict[dt.date, str]:
    """Dump files of a feed in a landing folder, by dump day."""
    pat = FEEDS[feed].pattern()
    found = {}
    for name in list_children(spark, landing):
        m = pat.match(name)
        if m:
            found[dt.date.fromisoformat(m.group(1))] = f"{landing.rstrip('/')}/{name}"
    return dict(sorted(found.items()))


def day_partition(raw_root: str, feed: str, day: str | dt.date) -> str:
    return f"{table_path(raw_root, FEEDS[feed].table)}/dump_date={as_date(day).isoformat()}"


def overwrite_daily_dump(df: DataFrame, raw_root: str, feed: str, day: str | dt.date) -> None:
    """Replace one day's raw partition with ``df`` (which may be empty)."""
    df.write.mode("overwrite").parquet(day_partition(raw_root, feed, day))


def reload_day(spark: SparkSession, path: str, raw_root: str, feed: str, day: str | dt.date) -> None:
    """Load one dump file as its day's partition, replacing only that day."""
    overwrite_daily_dump(FEEDS[feed].reader(spark, path), raw_root, feed, day)


def load_dumps(spark: SparkSession, landing: str, raw_root: str, feed: str) -> list[dt.date]:
    """Load every dump file of a feed found in ``landing``.

    Where files share one layout they are read in one job: the day comes from
    each row's file name and dynamic partition overwrite replaces exactly the
    days that have rows; days whose file has none are emptied one by one.
    Returns the days found.
    """
    spec = FEEDS[feed]
    files = landing_files(spark, landing, feed)
    if not files:
        return []
    if spec.one_file_per_read:
        for day, path in files.items():
            reload_day(spark, path, raw_root, feed, day)
        return list(files)
    df = spec.reader(spark, list(files.values()))
    day = F.regexp_extract(
        F.input_file_name(), rf"{re.escape(spec.prefix)}_(\d{{4}}-\d{{2}}-\d{{2}})\.{spec.extension}", 1
    )
    dated = df.withColumn("dump_date", F.to_date(day))
    # One row for each day file.
    filled = {r["dump_date"] for r in dated.select("dump_date").distinct().collect()}
    (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dump_date")
        .parquet(table_path(raw_root, spec.table))
    )
    for empty in files.keys() - filled:
        reload_day(spark, files[empty], raw_root, feed, empty)
    return list(files)
