"""Catalog statistics: exact rows and nulls, close distinct counts, better joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlake.plans import statistics
from tests.conftest import data_dir


def test_statistics_of_every_column(spark):
    earlier = {d.name for d in spark.catalog.listDatabases()}
    found = statistics.lake_table_statistics(spark, data_dir("odd")).collect()
    assert len({r.table_name for r in found}) == 11
    tables = {r.table_name for r in found}
    (database,) = {d.name for d in spark.catalog.listDatabases()} - earlier
    assert {t.name for t in spark.catalog.listTables(database)} >= {t.lower() for t in tables}
    for t in tables:
        rows = spark.table(f"{database}.{t}").cache()
        for r in (x for x in found if x.table_name == t):
            total, nulls, distinct = rows.agg(F.count("*"), F.count_if(F.col(r.column_name).isNull()), F.count_distinct(r.column_name)).first()
            assert (r.rows, r.nulls) == (total, nulls)
            assert abs(r.distinct_values - distinct) <= max(2, 0.2 * distinct)
