"""Operators on small hand-built rows: latest versions, validity periods,
ages, fleet utilisation, cohorts and orphan contract references."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentlake.operators import analytics, quality
from rentlake.operators.latest import latest_rows
from rentlake.operators.periods import validity_periods

D = dt.date


def test_latest_rows_keep_ties_and_drop_older_days(spark):
    df = spark.createDataFrame(
        [(1, "a", "20220103"), (1, "b", "20220105"), (1, "c", "20220105"), (1, "c", "20220105"),
         (2, "z", "20220101")], "k bigint, v string, ingest_date string")
    got = sorted(map(tuple, latest_rows(df, ["k"]).distinct().collect()))
    assert got == [(1, "b", "20220105"), (1, "c", "20220105"), (2, "z", "20220101")]


def test_validity_periods_reopen_and_same_day_changes(spark):
    rows = [(1, "ATIVO", D(2022, 1, 3)), (1, "ATIVO", D(2022, 1, 3)), (1, "INATIVO", D(2022, 2, 1)),
            (1, "ATIVO", D(2022, 3, 1)), (2, None, D(2022, 1, 3)), (2, "ATIVO", D(2022, 1, 3)),
            (2, None, D(2022, 1, 9))]
    df = spark.createDataFrame(rows, "id bigint, s string, d date")
    got = sorted(map(tuple, validity_periods(df, "id", F.col("s"), F.col("d"), "S").collect()),
                 key=repr)
    assert got == sorted([
        (1, "ATIVO", D(2022, 1, 3), D(2022, 2, 1), False),
        (1, "INATIVO", D(2022, 2, 1), D(2022, 3, 1), False),
        (1, "ATIVO", D(2022, 3, 1), None, True),
        (2, None, D(2022, 1, 3), D(2022, 1, 3), False),
        (2, "ATIVO", D(2022, 1, 3), D(2022, 1, 9), False),
        (2, None, D(2022, 1, 9), None, True)], key=repr)


def test_completed_years_with_leap_day_birthdays(spark):
    df = spark.createDataFrame([(D(2000, 2, 29), D(2018, 2, 28)), (D(2000, 2, 29), D(2018, 2, 27)),
                                (D(2000, 2, 29), D(2020, 2, 29)), (D(1960, 6, 30), D(2022, 6, 29))],
                               "b date, d date")
    ages = [r[0] for r in df.select(analytics.completed_years("b", "d")).collect()]
    assert ages == [18, 17, 20, 61]
    bands = [r[0] for r in df.select(analytics.age_band(analytics.completed_years("b", "d"))).collect()]
    assert bands == ["18-24", "under_18", "18-24", "55-64"]


def test_fleet_utilization_counts_overlaps_once(spark):
    rows = [(1, D(2022, 1, 30), D(2022, 2, 2)),   # Jan 30, 31, Feb 1
            (1, D(2022, 1, 31), D(2022, 2, 1)),   # Jan 31 again: counted once
            (2, D(2022, 6, 29), None),            # open: Jun 29, 30
            (3, D(2022, 3, 5), D(2022, 3, 1)),    # returned before it started: Mar 5 only
            (4, D(2022, 4, 2), D(2022, 4, 2))]    # same-day return: Apr 2 only
    df = spark.createDataFrame(rows, "IDVEICULO bigint, DATALOCACAO date, DATAENTREGA date")
    got = {(r.IDVEICULO, r.MES): (r.rented_days, round(r.utilization, 6))
           for r in analytics.fleet_utilization_month(df).collect()}
    assert got == {(1, 1): (2, round(2 / 31, 6)), (1, 2): (1, round(1 / 28, 6)),
                   (2, 6): (2, round(2 / 30, 6)), (3, 3): (1, round(1 / 31, 6)),
                   (4, 4): (1, round(1 / 30, 6))}


def test_cohort_retention(spark):
    rows = [(1, D(2022, 1, 5)), (1, D(2022, 1, 20)), (1, D(2022, 3, 1)), (2, D(2022, 1, 9)),
            (3, D(2022, 2, 1)), (3, None)]
    df = spark.createDataFrame(rows, "IDCLIENTE bigint, DATALOCACAO date")
    got = sorted(map(tuple, analytics.customer_cohort_retention(df).collect()))
    assert got == [(2022, 1, 0, 2), (2022, 1, 2, 1), (2022, 2, 0, 1)]


def test_orphan_contract_reasons(spark):
    # made-up contract rows
    docs = spark.createDataFrame(
        [("c1", " 12 "), ("c2", "12a"), ("c3", ""), ("c4", None), ("c5", "999"), ("c6", "0012"),
         ("c5", "999")], "idcontrato string, idcliente string")
    customers = spark.createDataFrame([(12,)], "IDCLIENTE bigint")
    got = sorted(map(tuple, quality.orphan_contracts(docs, customers).collect()), key=repr)
    assert got == sorted([("c2", "12a", "not_a_number"), ("c3", "", "missing"),
                          ("c4", None, "missing"), ("c5", "999", "unknown_customer")], key=repr)


def test_revenue_sums_are_exact_decimals(spark):
    rows = [(1, 1, D(2022, 1, 1), Decimal("0.10")), (2, 1, D(2022, 1, 2), Decimal("0.20")),
            (3, 1, D(2022, 1, 3), None)]
    df = spark.createDataFrame(rows, "IDLOCACAO bigint, IDDESPACHANTE bigint, DATALOCACAO date, "
                               "TOTAL decimal(10,2)").withColumn("DATAENTREGA", F.lit(None).cast("date"))
    r = analytics.agent_monthly_performance(df).first()
    assert (r.rentals, r.closed, r.revenue) == (3, 0, Decimal("0.30"))
