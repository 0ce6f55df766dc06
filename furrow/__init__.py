"""furrow: farm-fleet telemetry analytics on Spark.

Daily dumps from two tractor makers (flat Claas CSV rows, nested Fendt signal
and GPS documents) and a GPS tracker service are loaded into a raw layer,
staged incrementally into one table per source, pivoted into one shared wide
schema, enriched with tracker rows and split into runs.

Layout:

- ``furrow.functions``: Column expressions (geo distance, epoch conversions,
  status rounding).
- ``furrow.sources``: the raw layer, daily loaders for CSV and JSON dumps and
  the vehicle mapping.
- ``furrow.operators``: DataFrame-to-DataFrame transforms (staging, unify,
  runs, quality checks, reports, models).
- ``furrow.plans``: jobs over a raw-layer root, the versioned table store and
  the daily and full refresh.
- ``furrow.streaming``: Structured Streaming versions of ingest, sessionizing,
  deduplication and tracker enrichment.
"""

__version__ = "0.1.0"
