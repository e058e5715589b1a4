"""Tables in buckets: the same rows as the plain history, and no new dealing out."""

from __future__ import annotations

import pytest

from rentlake.operators import analytics, reports
from rentlake.plans import gold
from rentlake.plans.by_customer import customer_report_from_buckets
from rentlake.sinks.buckets import merge_rows, rows_not_stored
from rentlake.sinks.scratch import scratch_dir
from tests.conftest import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_from_buckets(spark, scale):
    assert_same(customer_report_from_buckets(spark, data_dir(scale), buckets=4), duck(scale), gold.RENTALS_BY_CUSTOMER_SQL)


@pytest.fixture(scope="module")
def tables(spark):
    path = scratch_dir(spark, "t-buckets")
    name = f"buckets_{path.rsplit('-', 1)[-1]}"
    rentals = "IDLOCACAO bigint, IDCLIENTE bigint, TOTAL decimal(10,2), DATALOCACAO date"
    rows = spark.createDataFrame([(1, 1, None, None), (1, 1, None, None), (2, None, None, None), (3, 1, None, None)], rentals)
    merge_rows(rows, f"{name}_r", "IDCLIENTE", f"{path}/r", 4)
    merge_rows(spark.createDataFrame([(1, "A")], "IDCLIENTE bigint, STATUS string"), f"{name}_c", "IDCLIENTE", f"{path}/c", 4)
    return rows, f"{name}_r", f"{name}_c", path


def test_merging_again_adds_only_new_rows(spark, tables):
    rows, name, _, path = tables
    more = spark.createDataFrame([(4, None, None, None), (3, 2, None, None)], rows.schema)
    for _ in range(2):
        merge_rows(rows.union(more), name, "IDCLIENTE", f"{path}/r", 4)
        assert spark_rows(spark.table(name)) == spark_rows(rows.union(more).distinct())


def test_stored_rows_stay_in_place(spark, tables):
    rows, rentals, customers, _ = tables
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = spark.table(rentals)

        def dealt(df):
            return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

        assert dealt(reports.rentals_by_customer(stored, spark.table(customers))) == 0
        assert dealt(analytics.customer_revenue(stored)) == 0
        keyed = rows_not_stored(rows, stored, "IDCLIENTE")._jdf.queryExecution().executedPlan().toString()
        join = keyed[keyed.index("SortMergeJoin [IDCLIENTE"):keyed.index("Bucketed: true")]
        # today's rows are dealt out twice, to find repeated ones and by key
        assert join.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
