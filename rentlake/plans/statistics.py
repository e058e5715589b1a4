"""Statistics of the lake's tables in the catalog, for the planning of SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from rentlake.plans import catalog
from rentlake.plans.lake import per_table
from rentlake.plans.runs import build_lake, lake_database, lake_tables

#: Lets Spark order joins by what the catalog knows of their tables.
COST_BASED = {"spark.sql.cbo.enabled": "true", "spark.sql.cbo.joinReorder.enabled": "true"}


def collect_statistics(spark: SparkSession, database: str, tables: list[str]) -> None:
    """Count rows, nulls and (approximately) distinct values of every column of
    the tables and store them in the catalog, in place of earlier figures."""
    per_table(lambda t: (spark.sql(f"ANALYZE TABLE `{database}`.`{t}` COMPUTE STATISTICS FOR ALL COLUMNS"),), tables)


def stored_statistics(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """``table_name, column_name, rows, nulls, distinct_values`` as the catalog
    has them; partition columns that only the storage needs are left out."""
    found = []
    for t in tables:
        about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED `{database}`.`{t}`").collect()}
        rows = int(re.search(r"(\d+) rows", about["Statistics"])[1])
        for column in spark.catalog.listColumns(f"{database}.{t}"):
            if not column.isPartition:
                known = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED `{database}`.`{t}` `{column.name}`").collect()}
                found.append((t, column.name, rows, int(known["num_nulls"]), int(known["distinct_count"])))
    return spark.createDataFrame(found, "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint")


def lake_table_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register all silver and gold tables, collect their statistics and return
    what the catalog then knows of each column."""
    lake = build_lake(spark, source_dir, "statistics")
    database = lake_database(lake)
    tables = catalog.register_tables(spark, database, lake_tables(lake), location=f"{lake.root}/_catalog")
    collect_statistics(spark, database, tables)
    return stored_statistics(spark, database, tables)
