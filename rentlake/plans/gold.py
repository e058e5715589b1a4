"""Gold report jobs. Each builds the silver inputs from the raw extracts,
computes its report, writes it as the gold table and returns it read back in
report order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import reports
from rentlake.operators.masking import BRONZE_RULES
from rentlake.plans import sql
from rentlake.plans.lake import Lake, run_bronze, run_gold, run_silver
from rentlake.plans.lake import ingest_days, silver_rows
from rentlake.sinks.files import write_table
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import GOLD_TABLES, RISK_TERM

# Report order: column names, a leading "-" meaning descending.
ORDER = {
    "rentals_by_model": ("-TOTAL", "MODELO", "ANO", "MES"),
    "rentals_by_agent": ("-TOTAL", "ID", "MODELO", "ANO", "MES"),
    "monthly_revenue": ("ANO", "MES"),
    "rentals_by_customer": ("ID", "ANO", "MES"),
    "risk_contracts": ("-ID",),
}


def sort_columns(report: str) -> list:
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in ORDER[report]]


def silver_from_raw(raw: RawTables, table: str) -> DataFrame:
    """The silver table a full history of all ingest days produces."""
    return silver_rows(BRONZE_RULES[table](raw.table(table)), table)


def _publish(spark: SparkSession, report: str, df: DataFrame) -> DataFrame:
    lake = Lake(scratch_dir(spark, f"gold-{report}"))
    name = GOLD_TABLES.get(report, report)
    write_table(df, lake.path("gold", name))
    return lake.gold(spark, name).orderBy(*sort_columns(report))


def rentals_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per vehicle model and rental month, busiest first."""
    raw = RawTables(spark, source_dir)
    df = reports.rentals_by_model(silver_from_raw(raw, "locacao"), silver_from_raw(raw, "veiculos"))
    return _publish(spark, "rentals_by_model", df)


def rentals_by_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced rentals per agent, model and month, credited to the own agent."""
    raw = RawTables(spark, source_dir)
    df = reports.rentals_by_agent(silver_from_raw(raw, "locacao"), silver_from_raw(raw, "veiculos"),
                                  silver_from_raw(raw, "despachantes"))
    return _publish(spark, "rentals_by_agent", df)


def rentals_by_agent_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent report with the original always-true agent condition."""
    raw = RawTables(spark, source_dir)
    return reports.rentals_by_agent_as_written(
        silver_from_raw(raw, "locacao"), silver_from_raw(raw, "veiculos"),
        silver_from_raw(raw, "despachantes"))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per rental month over all silver rentals, oldest first."""
    raw = RawTables(spark, source_dir)
    return _publish(spark, "monthly_revenue", reports.monthly_revenue(silver_from_raw(raw, "locacao")))


def rentals_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per active customer and month."""
    raw = RawTables(spark, source_dir)
    df = reports.rentals_by_customer(silver_from_raw(raw, "locacao"),
                                     silver_from_raw(raw, "clientes"))
    return _publish(spark, "rentals_by_customer", df)


def risk_contracts(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """Batch contracts whose text contains ``term``, by id descending."""
    raw = RawTables(spark, source_dir)
    return _publish(spark, "risk_contracts",
                    reports.risk_contracts(silver_from_raw(raw, "contratos"), term))


def risk_contracts_stream(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """The risk listing over contracts that arrived as messages (duplicate
    sends kept)."""
    from rentlake.streaming.decode import decode_contracts

    messages = decode_contracts(RawTables(spark, source_dir).contratos_stream())
    return reports.risk_contracts(messages, term)


_YM = "year(l.DATALOCACAO) AS ANO, month(l.DATALOCACAO) AS MES"


def report_sql(report: str, until: str | None = None) -> str:
    """Expected-result SQL of a gold report over silver built from the ingest
    days up to ``until`` (all days when None)."""
    sr, sv = sql.silver_rentals(until), sql.silver_vehicles(until)
    sa, sc = sql.silver_agents(until), sql.silver_customers(until)
    return {
        "rentals_by_model": f"""
SELECT v.MODELO, {_YM}, count(*) AS TOTAL
FROM {sr} l JOIN {sv} v ON v.IDVEICULO = l.IDVEICULO
GROUP BY ALL ORDER BY TOTAL DESC, MODELO, ANO, MES""",
        "rentals_by_agent": f"""
SELECT d.IDDESPACHANTE AS ID, v.MODELO, {_YM}, count(l.TOTAL) AS TOTAL
FROM {sr} l JOIN {sv} v ON l.IDVEICULO = v.IDVEICULO
JOIN {sa} d ON l.IDDESPACHANTE = d.IDDESPACHANTE
GROUP BY ALL ORDER BY TOTAL DESC, ID, MODELO, ANO, MES""",
        # the agent report exactly as originally written: the agent condition
        # compares the rental's agent id with itself
        "rentals_by_agent_as_written": f"""
SELECT d.IDDESPACHANTE AS ID, v.MODELO, {_YM}, count(l.TOTAL) AS TOTAL
FROM {sr} l JOIN {sv} v ON l.IDVEICULO = v.IDVEICULO
JOIN {sa} d ON l.IDDESPACHANTE = l.IDDESPACHANTE
GROUP BY ALL ORDER BY TOTAL DESC, ID, MODELO, ANO, MES""",
        "monthly_revenue": f"""
SELECT {_YM}, CAST(sum(l.TOTAL) AS DOUBLE) AS TOTAL FROM {sr} l
GROUP BY ALL ORDER BY ANO, MES""",
        "rentals_by_customer": f"""
SELECT c.IDCLIENTE AS ID, month(l.DATALOCACAO) AS MES, year(l.DATALOCACAO) AS ANO, count(*) AS TOTAL
FROM {sr} l JOIN {sc} c ON c.IDCLIENTE = l.IDCLIENTE
GROUP BY ALL ORDER BY ID, ANO, MES""",
        "risk_contracts": f"""
SELECT IDCONTRATO AS ID, IDCLIENTE FROM {sql.silver_contracts(until)}
WHERE CONTRATO LIKE '%{RISK_TERM}%' ORDER BY ID DESC""",
    }[report]


RENTALS_BY_MODEL_SQL = report_sql("rentals_by_model")
RENTALS_BY_AGENT_SQL = report_sql("rentals_by_agent")
RENTALS_BY_AGENT_AS_WRITTEN_SQL = report_sql("rentals_by_agent_as_written")
MONTHLY_REVENUE_SQL = report_sql("monthly_revenue")
RENTALS_BY_CUSTOMER_SQL = report_sql("rentals_by_customer")
RISK_CONTRACTS_SQL = report_sql("risk_contracts")


def gold_counts_sql(until: str | None = None) -> list[tuple[tuple[str, ...], str]]:
    """(gold table name, report subquery) pairs for row-count SQL."""
    return [((GOLD_TABLES[r],), f"({report_sql(r, until)})")
            for r in ("rentals_by_customer", "rentals_by_model", "rentals_by_agent",
                      "monthly_revenue", "risk_contracts")]


GOLD_REPORTS_RUN_SQL = sql.counts(gold_counts_sql(), ("report",))


def build_silver(spark: SparkSession, raw: RawTables, lake: Lake,
                 until: str | None = None) -> None:
    """Bronze and silver of every ingest day up to ``until`` in one pass per
    table (equal to running the days one by one, which the history rules
    guarantee)."""
    days = [d for d in ingest_days(raw) if until is None or d <= until]
    run_bronze(spark, raw, lake, days, count=False)
    run_silver(spark, lake, days, count=False)


def gold_reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the five gold tables from a silver layer built from every
    ingest day and replace each in full; returns each table's row count."""
    raw = RawTables(spark, source_dir)
    lake = Lake(scratch_dir(spark, "gold-run"))
    build_silver(spark, raw, lake)
    rows = run_gold(spark, lake)
    return spark.createDataFrame(rows, "report string, rows bigint")



RISK_CONTRACTS_STREAM_SQL = f"""
SELECT IDCONTRATO AS ID, IDCLIENTE FROM {sql.DECODED_MESSAGES}
WHERE CONTRATO LIKE '%{RISK_TERM}%' ORDER BY ID DESC"""
