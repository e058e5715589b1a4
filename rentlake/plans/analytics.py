"""Business analytics jobs over the current (latest-version) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlake.operators import analytics
from rentlake.plans import sql
from rentlake.plans.current import AGENT_BRANCH_HISTORY_SQL
from rentlake.plans.current import (
    current_agents_of, current_contracts_of, current_customers_of, current_rentals_of,
    current_vehicles_of)
from rentlake.sources.tables import RawTables
from rentlake.specs import BUSINESS_END_DATE, RISK_TERM


def _raw(spark, source_dir) -> RawTables:
    return RawTables(spark, source_dir)


def revenue_by_model_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per model and month over current rental versions."""
    raw = _raw(spark, source_dir)
    return analytics.revenue_by_model_month(current_rentals_of(raw.locacao()),
                                            current_vehicles_of(raw.veiculos()))


def revenue_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per branch and month (agent's current branch)."""
    raw = _raw(spark, source_dir)
    return analytics.revenue_by_branch_month(current_rentals_of(raw.locacao()),
                                             current_agents_of(raw.despachantes()))


def revenue_by_branch_at_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per branch and month, each rental credited to the
    branch its agent had on the rental day."""
    from rentlake.plans.current import agent_branch_history

    return analytics.revenue_by_branch_at_rental(
        current_rentals_of(_raw(spark, source_dir).locacao()),
        agent_branch_history(spark, source_dir))


def agent_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals opened and closed and revenue per agent and month."""
    return analytics.agent_monthly_performance(current_rentals_of(_raw(spark, source_dir).locacao()))


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime rentals, revenue and first/last rental day per customer."""
    return analytics.customer_revenue(current_rentals_of(_raw(spark, source_dir).locacao()))


def open_rentals(spark: SparkSession, source_dir: str, as_of: str = BUSINESS_END_DATE) -> DataFrame:
    """Rentals not returned as of ``as_of`` and how long they have been out."""
    return analytics.open_rentals(current_rentals_of(_raw(spark, source_dir).locacao()), as_of)


def rental_duration_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean and longest duration of completed rentals per model."""
    raw = _raw(spark, source_dir)
    return analytics.rental_duration_by_model(current_rentals_of(raw.locacao()),
                                              current_vehicles_of(raw.veiculos()))


def fleet_utilization_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rented days per vehicle and month and the share of the month."""
    return analytics.fleet_utilization_month(current_rentals_of(_raw(spark, source_dir).locacao()))


def top_models_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most-rented models of each month, ties kept."""
    return analytics.top_models_by_month(revenue_by_model_month(spark, source_dir))


def rentals_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per customer age band at the time of rental."""
    raw = _raw(spark, source_dir)
    return analytics.rentals_by_age_band(current_rentals_of(raw.locacao()),
                                         current_customers_of(raw.clientes()))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-rental month still renting N months later."""
    return analytics.customer_cohort_retention(current_rentals_of(_raw(spark, source_dir).locacao()))


def contracts_by_customer(spark: SparkSession, source_dir: str, term: str = RISK_TERM) -> DataFrame:
    """Distinct contracts and risk contracts per customer over exported
    documents and streamed messages."""
    from rentlake.streaming.decode import decode_contracts

    raw = _raw(spark, source_dir)
    return analytics.contracts_by_customer(current_contracts_of(raw.contratos()),
                                           decode_contracts(raw.contratos_stream()), term)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct renting customers per month (HyperLogLog++)."""
    return analytics.approx_monthly_active_customers(
        current_rentals_of(_raw(spark, source_dir).locacao()))


def approx_rental_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of rental totals per model."""
    raw = _raw(spark, source_dir)
    return analytics.approx_rental_total_quantiles(current_rentals_of(raw.locacao()),
                                                   current_vehicles_of(raw.veiculos()))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Trend forecast of each branch's revenue for the next ``horizon`` months."""
    return analytics.monthly_revenue_forecast(revenue_by_branch_month(spark, source_dir), horizon)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids linked by a shared CPF, CNH or phone, transitively."""
    from rentlake.operators.clusters import identity_clusters

    return identity_clusters(_raw(spark, source_dir).clientes())


_CR, _CV, _CA, _CC = (sql.CURRENT_RENTALS, sql.CURRENT_VEHICLES, sql.CURRENT_AGENTS,
                      sql.CURRENT_CUSTOMERS)
_DATED = f"(SELECT *, year(DATALOCACAO) AS ANO, month(DATALOCACAO) AS MES FROM {_CR} WHERE DATALOCACAO IS NOT NULL)"

REVENUE_BY_MODEL_MONTH_SQL = f"""
SELECT trim(upper(v.MODELO)) AS MODELO, r.ANO, r.MES, count(*) AS rentals,
       CAST(sum(r.TOTAL) AS DECIMAL(20,2)) AS revenue
FROM {_DATED} r JOIN {_CV} v ON r.IDVEICULO = v.IDVEICULO GROUP BY ALL"""

REVENUE_BY_BRANCH_MONTH_SQL = f"""
SELECT trim(upper(a.FILIAL)) AS FILIAL, r.ANO, r.MES, count(*) AS rentals,
       CAST(sum(r.TOTAL) AS DECIMAL(20,2)) AS revenue
FROM {_DATED} r JOIN {_CA} a ON r.IDDESPACHANTE = a.IDDESPACHANTE GROUP BY ALL"""

REVENUE_BY_BRANCH_AT_RENTAL_SQL = f"""
WITH p AS ({AGENT_BRANCH_HISTORY_SQL}),
q AS (SELECT IDDESPACHANTE, FILIAL, valid_to,
             CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY IDDESPACHANTE) THEN NULL
                  ELSE valid_from END AS f FROM p WHERE valid_to IS NULL OR valid_to > valid_from)
SELECT q.FILIAL, r.ANO, r.MES, count(*) AS rentals, CAST(sum(r.TOTAL) AS DECIMAL(20,2)) AS revenue
FROM {_DATED} r JOIN q ON r.IDDESPACHANTE = q.IDDESPACHANTE
 AND (q.f IS NULL OR r.DATALOCACAO >= q.f) AND (q.valid_to IS NULL OR r.DATALOCACAO < q.valid_to)
GROUP BY ALL"""

AGENT_MONTHLY_PERFORMANCE_SQL = f"""
SELECT IDDESPACHANTE, ANO, MES, count(*) AS rentals, count(DATAENTREGA) AS closed,
       CAST(sum(TOTAL) AS DECIMAL(20,2)) AS revenue FROM {_DATED} GROUP BY ALL"""

CUSTOMER_REVENUE_SQL = f"""
SELECT IDCLIENTE, count(*) AS rentals, CAST(sum(TOTAL) AS DECIMAL(20,2)) AS revenue,
       min(DATALOCACAO) AS first_rental, max(DATALOCACAO) AS last_rental
FROM {_CR} GROUP BY ALL"""

OPEN_RENTALS_SQL = f"""
SELECT IDLOCACAO, IDCLIENTE, IDDESPACHANTE, IDVEICULO, DATALOCACAO,
       CAST(DATE '{BUSINESS_END_DATE}' - DATALOCACAO AS INTEGER) AS days_open
FROM {_CR} WHERE DATAENTREGA IS NULL AND DATALOCACAO <= DATE '{BUSINESS_END_DATE}'"""

RENTAL_DURATION_BY_MODEL_SQL = f"""
SELECT trim(upper(v.MODELO)) AS MODELO, count(*) AS rentals,
       avg(r.DATAENTREGA - r.DATALOCACAO) AS avg_days,
       CAST(max(r.DATAENTREGA - r.DATALOCACAO) AS INTEGER) AS max_days
FROM {_CR} r JOIN {_CV} v ON r.IDVEICULO = v.IDVEICULO
WHERE r.DATALOCACAO IS NOT NULL AND r.DATAENTREGA IS NOT NULL AND r.DATAENTREGA >= r.DATALOCACAO
GROUP BY ALL"""

FLEET_UTILIZATION_MONTH_SQL = f"""
WITH iv AS (
  SELECT IDVEICULO, DATALOCACAO AS s,
         greatest(DATALOCACAO, CASE WHEN DATAENTREGA IS NULL THEN DATE '{BUSINESS_END_DATE}'
                                    ELSE DATAENTREGA - 1 END) AS e
  FROM {_CR} WHERE DATALOCACAO IS NOT NULL),
d AS (SELECT DISTINCT IDVEICULO, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM iv)
SELECT IDVEICULO, year(day) AS ANO, month(day) AS MES, CAST(count(*) AS INTEGER) AS rented_days,
       count(*) / max(day(last_day(day))) AS utilization
FROM d GROUP BY ALL"""

TOP_MODELS_BY_MONTH_SQL = f"""
SELECT ANO, MES, MODELO, rentals, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY ANO, MES ORDER BY rentals DESC) AS INTEGER) AS rank
  FROM ({REVENUE_BY_MODEL_MONTH_SQL})) WHERE rank <= 3"""

RENTALS_BY_AGE_BAND_SQL = f"""
WITH j AS (
  SELECT r.DATALOCACAO AS d, c.DATANASCIMENTO AS b FROM {_CR} r JOIN {_CC} c ON r.IDCLIENTE = c.IDCLIENTE),
a AS (SELECT *, year(d) - year(b) - CASE WHEN b + to_months(12 * (year(d) - year(b))) > d THEN 1 ELSE 0 END AS age FROM j)
SELECT CASE WHEN d IS NULL OR b IS NULL THEN 'unknown' WHEN age >= 65 THEN '65+'
            WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
            WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' ELSE 'under_18' END AS band,
       count(*) AS rentals
FROM a GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT IDCLIENTE, ANO * 12 + MES - 1 AS m FROM {_DATED}),
c AS (SELECT IDCLIENTE, min(m) AS c FROM m GROUP BY ALL)
SELECT CAST(c // 12 AS INTEGER) AS cohort_ano, CAST(c % 12 + 1 AS INTEGER) AS cohort_mes,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS customers
FROM m JOIN c USING (IDCLIENTE) GROUP BY ALL"""

# Exact distinct counts; the approximate job must lie within 5% of them.
MONTHLY_ACTIVE_CUSTOMERS_EXACT_SQL = f"""
SELECT ANO, MES, CAST(count(DISTINCT IDCLIENTE) AS DOUBLE) AS active_customers_est
FROM {_DATED} GROUP BY ALL"""

CONTRACTS_BY_CUSTOMER_SQL = f"""
WITH r AS (
  SELECT trim(IDCLIENTE) AS IDCLIENTE, IDCONTRATO, coalesce(CONTRATO LIKE '%{RISK_TERM}%', false) AS risk
  FROM {sql.CURRENT_CONTRACTS}
  UNION ALL
  SELECT trim(IDCLIENTE), IDCONTRATO, coalesce(CONTRATO LIKE '%{RISK_TERM}%', false)
  FROM {sql.DECODED_MESSAGES})
SELECT IDCLIENTE, count(DISTINCT IDCONTRATO) AS contracts,
       count(DISTINCT CASE WHEN risk THEN IDCONTRATO END) AS risk_contracts
FROM r WHERE IDCONTRATO IS NOT NULL AND IDCLIENTE IS NOT NULL AND IDCLIENTE <> ''
GROUP BY ALL"""
