"""Jobs that account for the lake's rows and columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import audit
from rentlake.operators.cleaning import SILVER_COLUMNS, SILVER_RULES
from rentlake.operators.masking import BRONZE_RULES
from rentlake.plans import sql
from rentlake.plans.gold import silver_from_raw
from rentlake.plans.lake import TABLES, Lake, ingest_days, per_table
from rentlake.plans.runs import silver_views
from rentlake.sinks.files import write_table
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import INGEST_DATE


def cleaned_rows(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows as silver has them, repeats and ``ingest_date`` included."""
    return SILVER_RULES[table](BRONZE_RULES[table](raw))


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and ingest day, how many raw rows silver filtered out, knew
    already, or added."""
    raw = RawTables(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        audit.reconcile(raw.table(t), cleaned_rows(raw.table(t), t)).select(F.lit(t).alias("table"), "*") for t in TABLES])


def silver_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, variety and skew of every silver column, read through the session
    views that analysts and reports use."""
    raw, lake = RawTables(spark, source_dir), Lake(scratch_dir(spark, "profile"))
    per_table(lambda t: write_table(silver_from_raw(raw, t), lake.path("silver", t)), TABLES)
    silver_views(spark, lake)
    return reduce(DataFrame.unionByName, [
        audit.column_profile(spark.table(t)).select(F.lit(t).alias("view_name"), "*") for t in TABLES])


def record_sightings(raw: RawTables, lake: Lake, table: str, days: list[str]) -> None:
    """Note when the silver rows of the given days were seen, beside silver.
    Running days again, in any order, changes nothing."""
    rows = raw.table(table).where(F.col(INGEST_DATE).isin(days))
    write_table(audit.sightings(cleaned_rows(rows, table)), lake.path("silver_seen", f"{table}/days={days[0]}-{days[-1]}"))


def row_lineage(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Each distinct silver row as JSON with the days it was first and last
    seen, from what ``record_sightings`` stored."""
    columns = SILVER_COLUMNS[table]
    stored = spark.read.parquet(lake.path("silver_seen", table)).select(*columns, "first_seen", "last_seen")
    key = "IDCONTRATO" if table == "contratos" else columns[0]
    return audit.merge_sightings(stored).select(
        F.lit(table).alias("table"), F.col(key).cast("string").alias("key_value"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("silver_row"), "first_seen", "last_seen")


def silver_row_lineage(spark: SparkSession, source_dir: str, chunk_days: int = 31) -> DataFrame:
    """Silver rows with the first and last ingest day of each, recorded while
    going through the days, ``chunk_days`` at a time."""
    raw, lake = RawTables(spark, source_dir), Lake(scratch_dir(spark, "lineage"))
    days = ingest_days(raw)

    def record(table: str) -> None:
        for i in range(0, len(days), chunk_days):
            record_sightings(raw, lake, table, days[i:i + chunk_days])

    per_table(record, TABLES)
    return reduce(DataFrame.unionByName, [row_lineage(spark, lake, t) for t in TABLES])


def _cleaned_sql(table: str) -> str:
    """Cleaned rows with their day: the silver SQL without its DISTINCT."""
    return sql.SILVER[table]().replace("SELECT DISTINCT", "SELECT ingest_date,", 1)


LAYER_RECONCILIATION_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS "table", ingest_date, raw_rows, raw_rows - coalesce(kept, 0) AS filtered,
       coalesce(kept, 0) - coalesce(new_rows, 0) AS repeated, coalesce(new_rows, 0) AS new_rows
FROM (SELECT ingest_date, count(*) AS raw_rows FROM {t} GROUP BY ALL)
LEFT JOIN (SELECT ingest_date, count(*) AS kept FROM {_cleaned_sql(t)} GROUP BY ALL) USING (ingest_date)
LEFT JOIN (SELECT ingest_date, count(*) AS new_rows FROM (
             SELECT min(ingest_date) AS ingest_date FROM {_cleaned_sql(t)} GROUP BY {", ".join(SILVER_COLUMNS[t])})
           GROUP BY ALL) USING (ingest_date)""" for t in TABLES)

SILVER_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS view_name, '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
FROM (SELECT {c} AS v, count(*) AS n FROM {sql.SILVER[t]()} GROUP BY ALL)""" for t in TABLES for c in SILVER_COLUMNS[t])
