"""Jobs over a raw-layer root, and the table store they publish into.

Every job takes ``(spark, root)`` and returns a lazy DataFrame:
``telemetry`` (staging, unified table, runs), ``checks`` (data quality),
``reports`` (daily reports), ``analytics`` (estimates, graphs, models) and
``operations`` (full refresh, replay). ``refresh`` holds the daily and full
refresh over a ``store.TableStore``; ``sql`` holds DuckDB formulations used to
check the jobs.
"""
