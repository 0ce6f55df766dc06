"""Shape of the physical plans that matter at scale."""

from __future__ import annotations

import re

from telemetry_cases import data_dir
from furrow.plans import analytics, telemetry


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_summary_stays_on_the_jvm_and_prunes_scans(spark):
    text = plan_text(telemetry.run_summary(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    claas_scan = re.search(r"ReadSchema: (struct<DateTime\S*)", text).group(1)
    assert claas_scan == "struct<DateTime:timestamp,SerialNumber:string,GpsLongitude:double,GpsLatitude:double>"
    assert "BroadcastExchange" in text


def test_pivot_shares_the_exchange_of_readings_and_fixes(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(telemetry.pivot_signals(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2


def test_distinct_estimate_trims_before_the_shuffle(spark):
    text = plan_text(analytics.approx_area_cells(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text
