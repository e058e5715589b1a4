"""The lake layout and the daily bronze, silver and gold runs."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.operators import reports
from rentlake.operators.cleaning import SILVER_RULES
from rentlake.operators.history import deduplicate, drop_ingest_date
from rentlake.operators.masking import BRONZE_RULES
from rentlake.sinks.files import append_new_rows, empty_partitions, read_history, unsorted_days, write_snapshot, write_table
from rentlake.sinks.scratch import list_names, path_exists, scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import BATCH_TABLES, CODEC, GOLD_TABLES, INGEST_DATE, RISK_TERM, SPECS

TABLES = tuple(t.name for t in BATCH_TABLES)

# Key columns of each silver table, used to narrow history comparisons.
SILVER_KEYS = {
    "clientes": ("IDCLIENTE",),
    "despachantes": ("IDDESPACHANTE",),
    "veiculos": ("IDVEICULO",),
    "locacao": ("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE"),
    "contratos": ("IDCONTRATO",),
}


def per_table(fn: Callable[[str], tuple], tables: Sequence[str]) -> list[tuple]:
    """Run one independent pipeline per table concurrently and return the
    results in table order. Each pipeline submits its own Spark jobs; the
    scheduler interleaves them, so small tables do not wait for large ones
    and the cluster stays busy. The first failure is raised."""
    if len(tables) <= 1:
        return [fn(t) for t in tables]
    with ThreadPoolExecutor(max_workers=len(tables), thread_name_prefix="lake-table") as pool:
        return list(pool.map(fn, tables))


def bronze_schema(table: str) -> T.StructType:
    """Schema of a bronze table: the raw schema after the bronze rule."""
    raw = SPECS[table].schema
    if table == "contratos":
        return T.StructType([f for f in raw.fields if f.name != "_id"])
    return raw


def silver_schema(spark: SparkSession, table: str) -> T.StructType:
    """Schema of a silver table, derived from the rules themselves."""
    empty = spark.createDataFrame([], bronze_schema(table))
    return drop_ingest_date(SILVER_RULES[table](empty)).schema


def silver_rows(bronze: DataFrame, table: str) -> DataFrame:
    """Distinct cleaned rows of bronze rows, without ``ingest_date``."""
    return deduplicate(drop_ingest_date(SILVER_RULES[table](bronze)))


def validate_day(day: str) -> str:
    """Refuse anything but a real calendar day written yyyyMMdd."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    dt.datetime.strptime(day, "%Y%m%d")
    return day


@dataclass(frozen=True)
class Lake:
    """Directory layout: ``<root>/<layer>/<table>``. Raw and bronze tables are
    partitioned by ``ingest_date``; silver tables are append-only histories;
    gold tables are replaced in full on each run."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def bronze(self, spark: SparkSession, table: str, day: str | None = None) -> DataFrame:
        path = self.path("bronze", table)
        schema = bronze_schema(table)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        df = spark.read.schema(schema).parquet(path)
        return df if day is None else df.where(F.col(INGEST_DATE) == F.lit(day))

    def silver(self, spark: SparkSession, table: str) -> DataFrame:
        return read_history(spark, self.path("silver", table), silver_schema(spark, table))

    def gold(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path("gold", name))


def run_bronze(spark: SparkSession, raw: RawTables, lake: Lake, days: list[str],
               tables: tuple[str, ...] = TABLES, count: bool = True) -> list[tuple[str, int]]:
    """Raw to bronze for the given days: mask each table by its bronze rule
    and replace exactly those days' partitions. Returns the rows now stored
    for the days, per table (-1 when ``count`` is off, for bulk builds)."""
    for d in days:
        validate_day(d)

    def one(t: str) -> tuple[str, int]:
        rows = raw.table(t).where(F.col(INGEST_DATE).isin(days))
        masked = BRONZE_RULES[t](rows)
        empty_partitions(masked, lake.path("bronze", t), days)
        write_snapshot(masked, lake.path("bronze", t))
        stored = (lake.bronze(spark, t).where(F.col(INGEST_DATE).isin(days)).count()
                  if count else -1)
        return (t, stored)

    with unsorted_days(spark):
        return per_table(one, tables)


def run_silver(spark: SparkSession, lake: Lake, days: list[str],
               tables: tuple[str, ...] = TABLES, count: bool = True) -> list[tuple[str, int]]:
    """Bronze to silver for the given days: clean by each table's silver rule
    and append the distinct rows not yet in the history. Returns each silver
    table's row count afterwards (-1 when ``count`` is off)."""

    def one(t: str) -> tuple[str, int]:
        bronze = lake.bronze(spark, t).where(F.col(INGEST_DATE).isin(days))
        append_new_rows(drop_ingest_date(SILVER_RULES[t](bronze)), lake.path("silver", t), keys=SILVER_KEYS[t])
        return (t, lake.silver(spark, t).count() if count else -1)

    return per_table(one, tables)


def gold_reports(silver: dict[str, DataFrame], term: str = RISK_TERM, counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five gold reports from the silver tables, keyed by gold table name,
    in no order. ``counts`` are the ``agent_model_counts`` if they are at hand."""
    loc = silver["locacao"]
    counts = reports.agent_model_counts(loc, silver["veiculos"]) if counts is None else counts
    return {
        GOLD_TABLES["rentals_by_customer"]: reports.customer_totals(loc, silver["clientes"]),
        GOLD_TABLES["rentals_by_model"]: reports.model_totals(counts),
        GOLD_TABLES["rentals_by_agent"]: reports.agent_totals(counts, silver["despachantes"]),
        GOLD_TABLES["monthly_revenue"]: reports.monthly_revenue(loc),
        GOLD_TABLES["risk_contracts"]: reports.risk_contracts(silver["contratos"], term),
    }


def run_gold(spark: SparkSession, lake: Lake) -> list[tuple[str, int]]:
    """Silver to gold: recompute the five reports from silver only and replace
    each gold table. Returns each gold table's row count."""
    silver = {t: lake.silver(spark, t) for t in TABLES}
    # both rental reports by model start from these counts, stored once
    counted = scratch_dir(spark, "rental-counts")
    reports.agent_model_counts(silver["locacao"], silver["veiculos"]).write.parquet(counted, compression=CODEC)
    frames = gold_reports(silver, counts=spark.read.parquet(counted))

    def one(name: str) -> tuple[str, int]:
        write_table(frames[name], lake.path("gold", name))
        return (name, lake.gold(spark, name).count())

    return per_table(one, list(frames))


def run_day(spark: SparkSession, raw: RawTables, lake: Lake, day: str) -> DataFrame:
    """One daily run: bronze, then silver, then gold for ``day``. A malformed
    day is refused before anything is written; rerunning a day changes
    nothing."""
    validate_day(day)
    rows = [("bronze", t, n) for t, n in run_bronze(spark, raw, lake, [day])]
    rows += [("silver", t, n) for t, n in run_silver(spark, lake, [day])]
    rows += [("gold", t, n) for t, n in run_gold(spark, lake)]
    return _counts(spark, rows, ("layer", "table", "rows"))


def ingest_days(raw: RawTables, tables: tuple[str, ...] = TABLES) -> list[str]:
    """Distinct ingest days over the raw tables, oldest first. One row per
    calendar day reaches the driver."""
    days = None
    for t in tables:
        d = raw.table(t).select(INGEST_DATE)
        days = d if days is None else days.unionByName(d)
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def _done_days(spark: SparkSession, lake: Lake) -> set[str]:
    return {n.split("=", 1)[1] for n in list_names(spark, lake.path("_state", "done"))
            if n.startswith("day=")}


def _mark_done(spark: SparkSession, lake: Lake, days: list[str]) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    marks = spark.createDataFrame([(d, stamp) for d in days], "day string, finished string")
    (marks.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(lake.path("_state", "done")))


def backfill(spark: SparkSession, raw: RawTables, lake: Lake, until: str | None = None,
             chunk_days: int = 31) -> list[str]:
    """Run bronze and silver for every ingest day up to ``until`` (all days
    when None), oldest first, ``chunk_days`` days per write. Finished days are
    recorded under ``_state`` and skipped on a restart; since both steps are
    idempotent, a stop at any point followed by a rerun gives the same lake.
    Returns the days processed by this call."""
    days = [d for d in ingest_days(raw) if until is None or d <= until]
    todo = [d for d in days if d not in _done_days(spark, lake)]
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        run_bronze(spark, raw, lake, chunk, count=False)
        run_silver(spark, lake, chunk, count=False)
        _mark_done(spark, lake, chunk)
    return todo


def _counts(spark: SparkSession, rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
    fields = [T.StructField(n, T.LongType() if n == "rows" else T.StringType()) for n in names]
    return spark.createDataFrame([tuple(r) for r in rows], T.StructType(fields))


def layer_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of every silver and gold table."""
    rows = per_table(lambda t: ("silver", t, lake.silver(spark, t).count()), TABLES)
    rows += per_table(lambda g: ("gold", g, lake.gold(spark, g).count()),
                      list(GOLD_TABLES.values()))
    return _counts(spark, rows, ("layer", "table", "rows"))
