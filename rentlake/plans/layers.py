"""Per-table bronze and silver jobs over the raw extracts.

Each job reads the raw tables under ``source_dir``, applies the layer's rule
and writes the result the way the daily run does (bronze partitioned by
``ingest_date``, silver appended as history) into a fresh lake under the
shared checkpoint root, then returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators.masking import BRONZE_RULES
from rentlake.plans import sql
from rentlake.plans.lake import Lake, silver_rows
from rentlake.sinks.files import append_new_rows, write_snapshot
from rentlake.sinks.groups import distinct_rows
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import INGEST_DATE, INITIAL_LOAD_DAY


def new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(scratch_dir(spark, label))


# ---------------------------------------------------------------- raw scans

def snapshot_scan(spark: SparkSession, source_dir: str, day: str = INITIAL_LOAD_DAY) -> DataFrame:
    """One day's raw rental extract, all columns unchanged; the day filter is
    pushed into the Parquet scan."""
    return RawTables(spark, source_dir).snapshot("locacao", day)


SNAPSHOT_SCAN_SQL = f"SELECT * FROM locacao WHERE ingest_date = '{INITIAL_LOAD_DAY}'"


# ---------------------------------------------------------------- bronze

def _bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    lake = new_lake(spark, f"bronze-{table}")
    write_snapshot(BRONZE_RULES[table](raw.table(table)), lake.path("bronze", table))
    return lake.bronze(spark, table)


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer extract with CPF/CNH digested and NOME/TELEFONE
    redacted, stored partitioned by ingest_date."""
    return _bronze(spark, source_dir, "clientes")


def bronze_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw agent extract with NOME redacted."""
    return _bronze(spark, source_dir, "despachantes")


def bronze_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw vehicle extract, unchanged."""
    return _bronze(spark, source_dir, "veiculos")


def bronze_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw rental extract, unchanged."""
    return _bronze(spark, source_dir, "locacao")


def bronze_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed contract document without the store's ``_id``."""
    return _bronze(spark, source_dir, "contratos")


BRONZE_CUSTOMERS_SQL = (
    "SELECT IDCLIENTE, md5(CPF) AS CPF, md5(CNH) AS CNH, VALIDADECNH, 'ANONIMIZADO' AS NOME, "
    "DATACADASTRO, DATANASCIMENTO, '0' AS TELEFONE, STATUS, ingest_date FROM clientes")
BRONZE_AGENTS_SQL = (
    "SELECT IDDESPACHANTE, 'ANONIMIZADO' AS NOME, STATUS, FILIAL, ingest_date FROM despachantes")
BRONZE_VEHICLES_SQL = "SELECT * FROM veiculos"
BRONZE_RENTALS_SQL = "SELECT * FROM locacao"
BRONZE_CONTRACTS_SQL = (
    "SELECT idcliente, idcontrato, datacadastro, contrato, observacao, ingest_date FROM contratos")


def snapshot_rewrite_day(spark: SparkSession, source_dir: str,
                         day: str = INITIAL_LOAD_DAY) -> DataFrame:
    """Write bronze rentals partitioned by ingest_date, then write ``day``
    again as a rerun would: the day is replaced, not doubled, and the other
    partitions are left as the first write made them."""
    raw = RawTables(spark, source_dir)
    lake = new_lake(spark, "bronze-rewrite")
    path = lake.path("bronze", "locacao")
    write_snapshot(raw.locacao(), path)
    write_snapshot(raw.snapshot("locacao", day), path)
    return lake.bronze(spark, "locacao")


SNAPSHOT_REWRITE_DAY_SQL = "SELECT * FROM locacao"


# ---------------------------------------------------------------- silver

def _silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    lake = new_lake(spark, f"silver-{table}")
    bronze = BRONZE_RULES[table](raw.table(table))
    append_new_rows(silver_rows(bronze, table), lake.path("silver", table))
    return lake.silver(spark, table)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Masked, typed, active-only history of every distinct customer version."""
    return _silver(spark, source_dir, "clientes")


def silver_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, available-only history of every distinct vehicle version."""
    return _silver(spark, source_dir, "veiculos")


def silver_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redacted, active-only history of every distinct agent version."""
    return _silver(spark, source_dir, "despachantes")


def silver_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed history of every distinct rental version, unfiltered."""
    return _silver(spark, source_dir, "locacao")


def silver_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contract documents with upper-case names and a parsed date."""
    return _silver(spark, source_dir, "contratos")


SILVER_CUSTOMERS_SQL = f"SELECT * FROM {sql.SILVER_CUSTOMERS}"
SILVER_VEHICLES_SQL = f"SELECT * FROM {sql.SILVER_VEHICLES}"
SILVER_AGENTS_SQL = f"SELECT * FROM {sql.SILVER_AGENTS}"
SILVER_RENTALS_SQL = f"SELECT * FROM {sql.SILVER_RENTALS}"
SILVER_CONTRACTS_SQL = f"SELECT * FROM {sql.SILVER_CONTRACTS}"


# ---------------------------------------------------------------- history

HISTORY_MERGE_DAY = "20220301"


def history_first_run(spark: SparkSession, source_dir: str,
                      day: str = INITIAL_LOAD_DAY) -> DataFrame:
    """The first silver rental run: no history exists, so the table is
    created from the day's distinct cleaned rows alone."""
    raw = RawTables(spark, source_dir)
    lake = new_lake(spark, "history-first")
    append_new_rows(silver_rows(raw.snapshot("locacao", day), "locacao"),
                    lake.path("silver", "locacao"))
    return lake.silver(spark, "locacao")


HISTORY_FIRST_RUN_SQL = (f"SELECT DISTINCT {sql.SILVER_RENTAL_COLUMNS} FROM locacao "
                         f"WHERE ingest_date = '{INITIAL_LOAD_DAY}'")


def history_merge(spark: SparkSession, source_dir: str, day: str = HISTORY_MERGE_DAY) -> DataFrame:
    """Merge ``day``'s cleaned rentals into the history of all earlier days.
    The history is built first (days before ``day``), then only the day's
    rows not already stored are appended."""
    raw = RawTables(spark, source_dir)
    lake = new_lake(spark, "history-merge")
    path = lake.path("silver", "locacao")
    earlier = raw.locacao().where(F.col(INGEST_DATE) < F.lit(day))
    append_new_rows(silver_rows(earlier, "locacao"), path)
    append_new_rows(silver_rows(raw.snapshot("locacao", day), "locacao"), path)
    return lake.silver(spark, "locacao")


HISTORY_MERGE_SQL = (f"SELECT DISTINCT {sql.SILVER_RENTAL_COLUMNS} FROM locacao "
                     f"WHERE ingest_date <= '{HISTORY_MERGE_DAY}'")


def deduplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rental extracts with exact repeated rows removed (whole-row
    comparison, ingest_date included, NULLs equal)."""
    return distinct_rows(RawTables(spark, source_dir).locacao())


DEDUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM locacao"

