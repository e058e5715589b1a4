"""Behaviour of the daily runs: reruns, day order, restarts, refusal of bad
days, history fallbacks, catalog registration."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentlake.operators.history import SchemaDriftError
from rentlake.plans import  ingest
from rentlake.plans.export import export_tables, fixed_length_columns
from rentlake.plans.gold import build_silver
from rentlake.plans.lake import (TABLES, Lake, backfill, ingest_days, run_bronze, run_day,
                                 run_silver)
from rentlake.sinks.files import LEGACY_CONF, append_new_rows, parquet_format, write_table
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import LandedTables, RawTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def days(raw):
    return ingest_days(raw)


def snapshot(spark, lake, layer):
    out = {}
    for t in TABLES:
        df = lake.bronze(spark, t) if layer == "bronze" else lake.silver(spark, t)
        out[t] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_bronze_rerun_replaces_only_the_day(spark, raw, days):
    lake = Lake(scratch_dir(spark, "t-bronze"))
    run_bronze(spark, raw, lake, days[:3])
    first = snapshot(spark, lake, "bronze")
    counts = run_bronze(spark, raw, lake, [days[1]])
    assert snapshot(spark, lake, "bronze") == first
    expected = {t: raw.snapshot(t, days[1]).count() for t in TABLES}
    assert dict(counts) == expected


def test_landed_days_become_bronze_and_an_emptied_day_goes(spark, raw, days):
    root, day, other = scratch_dir(spark, "t-land"), days[0], days[1]
    for d in (day, other):
        ingest.extract_tables({t: raw.snapshot(t, d) for t in TABLES if t != "contratos"}, root, d)
        ingest.land_documents(ingest.as_documents(raw.snapshot("contratos", d)), f"{root}/contratos", d)
    landed, direct = Lake(scratch_dir(spark, "t-landed")), Lake(scratch_dir(spark, "t-direct"))
    run_bronze(spark, LandedTables(spark, root), landed, [day, other])
    run_bronze(spark, raw, direct, [day, other])
    first = snapshot(spark, direct, "bronze")
    assert snapshot(spark, landed, "bronze") == first
    # the day's rentals are landed again, without a row
    ingest.extract_tables({"locacao": raw.snapshot("locacao", day).limit(0)}, root, day)
    counts = dict(run_bronze(spark, LandedTables(spark, root), landed, [day]))
    assert counts["locacao"] == 0
    left = snapshot(spark, landed, "bronze")
    assert left["locacao"] == [r for r in first["locacao"] if r[-1] == other]
    assert left["clientes"] == first["clientes"]


def test_legacy_format_ends_with_its_block(spark):
    before = spark.conf.get(LEGACY_CONF)
    with pytest.raises(ZeroDivisionError), parquet_format(spark, legacy=True):
        assert spark.conf.get(LEGACY_CONF) == "true"
        1 / 0
    assert spark.conf.get(LEGACY_CONF) == before


def test_only_the_export_has_the_legacy_layout(spark):
    lake = Lake(scratch_dir(spark, "t-export"))
    prices = spark.range(100).selectExpr("id", "CAST(id / 4 AS decimal(10,2)) AS price", "CAST(id AS decimal(4,0)) AS share")
    for _ in range(2):  # an export replaces the one before
        export_tables({"prices": prices, "ids": spark.range(3).toDF("id")}, lake)
    write_table(prices, lake.path("gold", "prices"))
    copy = lake.path("export", "prices")
    assert fixed_length_columns(spark, copy) == {"price", "share"}
    assert fixed_length_columns(spark, lake.path("export", "ids")) == fixed_length_columns(spark, lake.path("gold", "prices")) == set()
    assert spark.read.parquet(copy).schema == lake.gold(spark, "prices").schema
    assert spark.read.parquet(copy).exceptAll(prices).isEmpty() and spark.read.parquet(copy).count() == 100


def test_silver_is_independent_of_day_order_and_reruns(spark, raw, days):
    chosen = days[:4]
    forward = Lake(scratch_dir(spark, "t-fwd"))
    run_bronze(spark, raw, forward, chosen)
    for d in chosen:
        run_silver(spark, forward, [d])
    backward = Lake(scratch_dir(spark, "t-bwd"))
    run_bronze(spark, raw, backward, chosen)
    for d in reversed(chosen):
        run_silver(spark, backward, [d])
    run_silver(spark, backward, [chosen[0]])
    assert snapshot(spark, forward, "silver") == snapshot(spark, backward, "silver")


def test_backfill_resumes_and_equals_all_at_once(spark, raw, days):
    whole = Lake(scratch_dir(spark, "t-whole"))
    build_silver(spark, raw, whole)
    stepped = Lake(scratch_dir(spark, "t-stepped"))
    backfill(spark, raw, stepped, until=days[len(days) // 2], chunk_days=40)
    rest = backfill(spark, raw, stepped, chunk_days=40)
    assert rest and rest[0] > days[len(days) // 2]
    assert backfill(spark, raw, stepped) == []
    assert snapshot(spark, stepped, "silver") == snapshot(spark, whole, "silver")


def test_malformed_day_is_refused_before_writing(spark, raw):
    root = scratch_dir(spark, "t-bad")
    for bad in ("2022-03-01", "20220230", "2022031", "abc"):
        with pytest.raises(ValueError):
            run_day(spark, raw, Lake(root), bad)
    assert not os.path.exists(root)


def test_missing_history_starts_empty_and_drift_raises(spark):
    root = scratch_dir(spark, "t-hist")
    today = spark.createDataFrame([(1, "a")], "k bigint, v string")
    append_new_rows(today, f"{root}/h")
    append_new_rows(today.select("v", "k"), f"{root}/h")
    assert spark.read.parquet(f"{root}/h").count() == 1
    drifted = spark.createDataFrame([(1, 2)], "k bigint, v int")
    with pytest.raises(SchemaDriftError):
        append_new_rows(drifted, f"{root}/h")


def test_snapshot_scan_prunes_to_the_day(spark, raw):
    df = raw.snapshot("locacao", "20220103")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ingest_date" in plan
    assert df.where(F.col("ingest_date") != "20220103").count() == 0
