"""Silver rentals and customers kept together by customer.

The two largest tables of the customer reports are stored a second time, in
buckets by IDCLIENTE. The daily merge and these reports then leave the stored
rows where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import reports
from rentlake.plans.lake import Lake, ingest_days, run_bronze, silver_rows
from rentlake.plans.runs import lake_database
from rentlake.sinks.buckets import BUCKETS, merge_rows
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import INGEST_DATE

KEY = "IDCLIENTE"
TABLES = ("clientes", "locacao")


def table_name(database: str, table: str) -> str:
    return f"{database}.{table}_by_customer"


def merge_days(spark: SparkSession, lake: Lake, database: str, days: list[str], buckets: int = BUCKETS) -> None:
    """Add the new silver rows of these bronze days to both tables, in any order
    and as often as needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake.root}/_catalog'")
    for t in TABLES:
        rows = silver_rows(lake.bronze(spark, t).where(F.col(INGEST_DATE).isin(days)), t)
        merge_rows(rows, table_name(database, t), KEY, lake.path("silver_by_customer", t), buckets)


def customer_report_from_buckets(spark: SparkSession, source_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Rentals per active customer and month, from silver tables stored by
    customer: first all days but the last ten are merged, then these."""
    raw, lake = RawTables(spark, source_dir), Lake(scratch_dir(spark, "by-customer"))
    days = ingest_days(raw)
    run_bronze(spark, raw, lake, days, TABLES, count=False)
    database = lake_database(lake)
    for part in (days[:-10], days[-10:]):
        merge_days(spark, lake, database, part, buckets)
    clientes, locacao = (spark.table(table_name(database, t)) for t in TABLES)
    return reports.rentals_by_customer(locacao, clientes)
