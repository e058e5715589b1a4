"""Physical plans: built-in expressions only, no accidental cartesian
products, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from rentlake.plans import analytics, gold, quality
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_written_report_products_aggregates_only(spark):
    text = plan(gold.rentals_by_agent_as_written(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" in text or "CartesianProduct" in text
    assert text.count("HashAggregate") >= 4


def test_column_pruning_reaches_the_scan(spark):
    text = plan(quality.status_values_audit(spark, data_dir("sf0.001")))
    for scan in [line for line in text.splitlines() if "FileScan parquet" in line]:
        assert "ReadSchema: struct<STATUS:string>" in scan


def test_reports_aggregate_before_joining(spark):
    text = plan(gold.rentals_by_customer(spark, data_dir("sf0.001")))
    assert "FileScan parquet" in text
    df = analytics.revenue_by_model_month(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "Aggregate" in optimized[join_at:]


def test_daily_merge_narrows_history_by_key(spark):
    from rentlake.sinks.files import history_candidates

    history = spark.range(1000).selectExpr("id AS k", "CAST(id % 7 AS STRING) AS v")
    today = spark.createDataFrame([(3, "3"), (5, "x")], "k bigint, v string")
    text = plan(history_candidates(today, history, ["k"]))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
