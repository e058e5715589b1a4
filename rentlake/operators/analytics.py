"""Business analytics over the current (latest-version) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.dates import days_in_month
from rentlake.functions.text import trim_spaces
from rentlake.specs import BUSINESS_END_DATE, RISK_TERM

REVENUE_TYPE = "decimal(20,2)"

AGE_BANDS = (  # lower bound in completed years, band label
    (65, "65+"), (55, "55-64"), (45, "45-54"), (35, "35-44"), (25, "25-34"),
    (18, "18-24"), (0, "under_18"),
)


def _dated(rentals: DataFrame) -> DataFrame:
    return (rentals.where(F.col("DATALOCACAO").isNotNull())
            .withColumns({"ANO": F.year("DATALOCACAO"), "MES": F.month("DATALOCACAO")}))


def _revenue_by_dimension(rentals: DataFrame, dim: DataFrame, key: str,
                          label: str) -> DataFrame:
    per_key = (_dated(rentals).groupBy(key, "ANO", "MES")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("TOTAL").alias("rev")))
    joined = per_key.join(dim.select(key, label), key)
    return (joined.groupBy(label, "ANO", "MES")
            .agg(F.sum("n").alias("rentals"), F.sum("rev").cast(REVENUE_TYPE).alias("revenue")))


def revenue_by_model_month(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Revenue and rental count per model (upper-cased, trimmed) and month."""
    dim = vehicles.select("IDVEICULO", trim_spaces(F.upper("MODELO")).alias("MODELO"))
    out = _revenue_by_dimension(rentals, dim, "IDVEICULO", "MODELO")
    return out.select("MODELO", "ANO", "MES", "rentals", "revenue")


def revenue_by_branch_month(rentals: DataFrame, agents: DataFrame) -> DataFrame:
    """Revenue and rental count per branch and month, each rental credited to
    its agent's current branch (upper-cased, trimmed)."""
    dim = agents.select("IDDESPACHANTE", trim_spaces(F.upper("FILIAL")).alias("FILIAL"))
    out = _revenue_by_dimension(rentals, dim, "IDDESPACHANTE", "FILIAL")
    return out.select("FILIAL", "ANO", "MES", "rentals", "revenue")


def revenue_by_branch_at_rental(rentals: DataFrame, branch_periods: DataFrame) -> DataFrame:
    """Revenue and rentals per branch and month, crediting each rental to the
    branch its agent had on the rental day (an as-of join).

    ``branch_periods`` holds IDDESPACHANTE, FILIAL, valid_from, valid_to.
    Rental days before an agent's first known period take its first branch;
    periods are half-open [valid_from, valid_to), so exactly one covers each
    day. Rentals are aggregated per (agent, day) first, so the range join
    sees at most one row per agent and day however busy the agent is, and
    it is an equi-join on the agent with a range condition, never a
    product. Rentals of agents with no extract are left out.
    """
    per_day = (_dated(rentals).groupBy("IDDESPACHANTE", "DATALOCACAO", "ANO", "MES")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("TOTAL").alias("rev")))
    first = F.min("valid_from").over(Window.partitionBy("IDDESPACHANTE"))
    # an agent at two branches on one day has an empty period there
    lasting = branch_periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    periods = (lasting.withColumn("_first", first)
               .select(F.col("IDDESPACHANTE").alias("_agent"), "FILIAL",
                       F.when(F.col("valid_from") == F.col("_first"), F.lit(None).cast("date"))
                       .otherwise(F.col("valid_from")).alias("_from"),
                       F.col("valid_to").alias("_to")))
    day = F.col("DATALOCACAO")
    cond = ((per_day["IDDESPACHANTE"] == periods["_agent"])
            & (periods["_from"].isNull() | (day >= periods["_from"]))
            & (periods["_to"].isNull() | (day < periods["_to"])))
    joined = per_day.join(periods, cond)
    return (joined.groupBy("FILIAL", "ANO", "MES")
            .agg(F.sum("n").alias("rentals"), F.sum("rev").cast(REVENUE_TYPE).alias("revenue")))


def agent_monthly_performance(rentals: DataFrame) -> DataFrame:
    """Rentals opened, closed and revenue per agent id and month."""
    return (_dated(rentals).groupBy("IDDESPACHANTE", "ANO", "MES")
            .agg(F.count(F.lit(1)).alias("rentals"), F.count("DATAENTREGA").alias("closed"),
                 F.sum("TOTAL").cast(REVENUE_TYPE).alias("revenue")))


def customer_revenue(rentals: DataFrame) -> DataFrame:
    """Lifetime rental count, revenue and first/last rental day per customer."""
    return (rentals.groupBy("IDCLIENTE")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.sum("TOTAL").cast(REVENUE_TYPE).alias("revenue"),
                 F.min("DATALOCACAO").alias("first_rental"),
                 F.max("DATALOCACAO").alias("last_rental")))


def open_rentals(rentals: DataFrame, as_of: str = BUSINESS_END_DATE) -> DataFrame:
    """Rentals without a return day that started on or before ``as_of``."""
    day = F.lit(as_of).cast("date")
    return (rentals.where(F.col("DATAENTREGA").isNull() & (F.col("DATALOCACAO") <= day))
            .select("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO", "DATALOCACAO",
                    F.datediff(day, F.col("DATALOCACAO")).alias("days_open")))


def rental_duration_by_model(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count, mean and longest duration in days of completed rentals per model."""
    done = rentals.where(F.col("DATALOCACAO").isNotNull() & F.col("DATAENTREGA").isNotNull()
                         & (F.col("DATAENTREGA") >= F.col("DATALOCACAO")))
    per_vehicle = (done.withColumn("d", F.datediff("DATAENTREGA", "DATALOCACAO"))
                   .groupBy("IDVEICULO")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("s"),
                        F.max("d").alias("m")))
    dim = vehicles.select("IDVEICULO", trim_spaces(F.upper("MODELO")).alias("MODELO"))
    return (per_vehicle.join(dim, "IDVEICULO").groupBy("MODELO")
            .agg(F.sum("n").alias("rentals"),
                 (F.sum("s") / F.sum("n")).cast("double").alias("avg_days"),
                 F.max("m").cast("int").alias("max_days")))


def fleet_utilization_month(rentals: DataFrame, period_end: str = BUSINESS_END_DATE) -> DataFrame:
    """Distinct rented days per vehicle and calendar month, and the share of
    the month they represent.

    A rental covers its start day through the day before its return; an open
    rental runs through ``period_end``; a return on or before the start day
    covers the start day only. Each rental gives one row per month, with a bit
    for each day it covers. A vehicle's days in a month are the bits set in any
    of them, which Spark combines before it shuffles.
    """
    start = F.col("DATALOCACAO")
    last_day = F.coalesce(F.date_sub(F.col("DATAENTREGA"), 1), F.lit(period_end).cast("date"))
    end = F.greatest(start, last_day)
    months = F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
    parts = (rentals.where(start.isNotNull())
             .select("IDVEICULO", start.alias("s"), end.alias("e"), F.explode(months).alias("month")))
    first = F.greatest("s", "month")
    days = F.datediff(F.least(F.col("e"), F.last_day("month")), first) + 1
    # as many ones as days, moved to the first day's place
    bits = F.expr("shiftleft(shiftleft(1L, days) - 1, first_day)")
    per_month = (parts.withColumns({"days": days, "first_day": F.dayofmonth(first) - 1})
                 .groupBy("IDVEICULO", F.year("month").alias("ANO"), F.month("month").alias("MES"))
                 .agg(F.bit_count(F.bit_or(bits)).cast("int").alias("rented_days")))
    return per_month.withColumn(
        "utilization", F.col("rented_days") / days_in_month(F.col("ANO"), F.col("MES")))


def top_models_by_month(model_month: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most-rented models of each month with ties kept
    (rank = 1 + number of models with strictly more rentals). A month's window
    holds one row per model, so it stays small at any data size."""
    w = Window.partitionBy("ANO", "MES").orderBy(F.desc("rentals"))
    return (model_month.select("ANO", "MES", "MODELO", "rentals")
            .withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top))


def completed_years(birth: str, day: str):
    """Whole years from ``birth`` to ``day``; a 29 February birthday falls on
    28 February in other years (add_months clamps to the month's end)."""
    years = F.year(day) - F.year(birth)
    anniversary = F.add_months(F.col(birth), years * 12)
    return years - F.when(anniversary > F.col(day), 1).otherwise(0)


def age_band(age) -> F.Column:
    expr = None
    for low, label in AGE_BANDS:
        expr = (F.when(age >= low, label) if expr is None else expr.when(age >= low, label))
    return expr.otherwise("under_18")


def rentals_by_age_band(rentals: DataFrame, customers: DataFrame) -> DataFrame:
    """Rental count per customer age band at the time of rental."""
    per_day = rentals.groupBy("IDCLIENTE", "DATALOCACAO").agg(F.count(F.lit(1)).alias("n"))
    joined = per_day.join(customers.select("IDCLIENTE", "DATANASCIMENTO"), "IDCLIENTE")
    band = F.when(F.col("DATALOCACAO").isNull() | F.col("DATANASCIMENTO").isNull(),
                  F.lit("unknown")).otherwise(
        age_band(completed_years("DATANASCIMENTO", "DATALOCACAO")))
    return joined.groupBy(band.alias("band")).agg(F.sum("n").alias("rentals"))


def customer_cohort_retention(rentals: DataFrame) -> DataFrame:
    """Customers of each first-rental month cohort renting again N months later."""
    months = (_dated(rentals)
              .select("IDCLIENTE", (F.col("ANO") * 12 + F.col("MES") - 1).alias("m")).distinct())
    cohorts = months.groupBy("IDCLIENTE").agg(F.min("m").alias("c"))
    return (months.join(cohorts, "IDCLIENTE")
            .groupBy(F.floor(F.col("c") / 12).cast("int").alias("cohort_ano"),
                     (F.col("c") % 12 + 1).cast("int").alias("cohort_mes"),
                     (F.col("m") - F.col("c")).cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))


def contracts_by_customer(documents: DataFrame, messages: DataFrame,
                          term: str = RISK_TERM) -> DataFrame:
    """Distinct contracts and risk contracts per customer over both sources.
    Both inputs carry IDCLIENTE, IDCONTRATO and CONTRATO."""
    def prep(df):
        return df.select(trim_spaces("IDCLIENTE").alias("IDCLIENTE"), "IDCONTRATO",
                         F.coalesce(F.col("CONTRATO").contains(term), F.lit(False)).alias("risk"))

    rows = prep(documents).unionByName(prep(messages)).where(
        F.col("IDCONTRATO").isNotNull() & F.col("IDCLIENTE").isNotNull()
        & (F.col("IDCLIENTE") != ""))
    per_contract = rows.groupBy("IDCLIENTE", "IDCONTRATO").agg(F.max("risk").alias("risk"))
    return per_contract.groupBy("IDCLIENTE").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("risk")).alias("risk_contracts"))


def approx_monthly_active_customers(rentals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct renting customers per month. The
    sketch is merged across partitions, so the cost is one small state per
    month and map task; repeated rentals of one customer never change it."""
    return (_dated(rentals).groupBy("ANO", "MES")
            .agg(F.approx_count_distinct("IDCLIENTE", rsd).cast("double")
                 .alias("active_customers_est")))


def approx_rental_total_quantiles(rentals: DataFrame, vehicles: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of rental totals per model (Greenwald-Khanna
    summaries merged across partitions; rank error about 1/accuracy)."""
    dim = vehicles.select("IDVEICULO", trim_spaces(F.upper("MODELO")).alias("MODELO"))
    priced = _dated(rentals).where(F.col("TOTAL").isNotNull()).select("IDVEICULO", "TOTAL")
    q = F.percentile_approx(F.col("TOTAL").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = priced.join(dim, "IDVEICULO").groupBy("MODELO").agg(q.alias("q"))
    return out.select("MODELO", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def monthly_revenue_forecast(branch_month: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast revenue per branch for the ``horizon`` months after the last
    month in the data, by an ordinary least-squares trend fitted per branch
    over its monthly revenue (built-in regression aggregates, one pass).

    A branch with a single month of revenue has no trend and keeps that
    revenue. Output: FILIAL, ANO, MES, months_ahead,
    forecast_revenue (double), history_months.
    """
    series = (branch_month.where(F.col("revenue").isNotNull())
              .select("FILIAL", (F.col("ANO") * 12 + F.col("MES") - 1).alias("m"),
                      F.col("revenue").cast("double").alias("y")))
    fit = series.groupBy("FILIAL").agg(
        F.regr_slope("y", "m").alias("slope"), F.regr_intercept("y", "m").alias("intercept"),
        F.avg("y").alias("mean"), F.count(F.lit(1)).alias("history_months"))
    last = series.agg(F.max("m").alias("last_m"))
    steps = branch_month.sparkSession.range(1, horizon + 1).select(
        F.col("id").cast("int").alias("months_ahead"))
    grid = fit.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(steps))
    target = F.col("last_m") + F.col("months_ahead")
    trend = F.col("intercept") + F.col("slope") * target
    value = F.when(F.col("slope").isNotNull(), trend).otherwise(F.col("mean"))
    return grid.select("FILIAL", F.floor(target / 12).cast("int").alias("ANO"),
                       (target % 12 + 1).cast("int").alias("MES"), "months_ahead",
                       F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
                       "history_months")
