"""Gold reports over the silver tables.

Every report groups by the calendar year and month of the rental day
(``DATALOCACAO``), never by the return day or by the vehicle's model year.
Joins with dimensions are inner, and a dimension key with several silver
versions multiplies its rentals, as the silver history defines.

Rentals are aggregated to (dimension key, year, month) before any join. The
sums and counts are then multiplied out over the dimension rows. This gives
exactly the counts of the row-level join, but the join sees one row per
(key, month) instead of one per rental, so a customer, agent or vehicle that
holds a large share of all rentals cannot make one join task dominate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.specs import RISK_TERM

# Broadcast the model-month side of the as-written agent report only below
# this many rows; above it the plain cartesian product is planned.
MODEL_MONTH_BROADCAST_ROWS = 1_000_000


def _year_month(df: DataFrame, day: str = "DATALOCACAO") -> DataFrame:
    return df.withColumns({"ANO": F.year(day), "MES": F.month(day)})


def rentals_by_model(locacao: DataFrame, veiculos: DataFrame) -> DataFrame:
    """``locacaoVeiculos``: rentals per vehicle model and month, busiest first."""
    per_vehicle = (_year_month(locacao).groupBy("IDVEICULO", "ANO", "MES")
                   .agg(F.count(F.lit(1)).alias("n")))
    joined = per_vehicle.join(veiculos.select("IDVEICULO", "MODELO"), "IDVEICULO")
    return (joined.groupBy("MODELO", "ANO", "MES").agg(F.sum("n").alias("TOTAL"))
            .orderBy(F.desc("TOTAL"), "MODELO", "ANO", "MES"))


def agent_model_counts(locacao: DataFrame, veiculos: DataFrame) -> DataFrame:
    """Rentals (``n``) and priced ones (``priced``) of each agent id, vehicle
    model and month."""
    rentals = _year_month(locacao).select("IDVEICULO", "IDDESPACHANTE", "ANO", "MES", F.col("TOTAL").isNotNull().alias("_priced"))
    return (rentals.join(veiculos.select("IDVEICULO", "MODELO"), "IDVEICULO")
            .groupBy("IDDESPACHANTE", "MODELO", "ANO", "MES")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("_priced").alias("priced")))


def model_totals(counts: DataFrame) -> DataFrame:
    """``rentals_by_model`` from ``agent_model_counts``, in no order."""
    return counts.groupBy("MODELO", "ANO", "MES").agg(F.sum("n").alias("TOTAL"))


def agent_totals(counts: DataFrame, despachantes: DataFrame) -> DataFrame:
    """``rentals_by_agent`` from ``agent_model_counts``, in no order. Counts
    repeat for each of the agent's stored rows."""
    agents = despachantes.groupBy("IDDESPACHANTE").agg(F.count(F.lit(1)).alias("copies"))
    return counts.join(agents, "IDDESPACHANTE").select(
        F.col("IDDESPACHANTE").alias("ID"), "MODELO", "ANO", "MES", (F.col("priced") * F.col("copies")).alias("TOTAL"))


def rentals_by_agent(locacao: DataFrame, veiculos: DataFrame,
                     despachantes: DataFrame) -> DataFrame:
    """``locacaoDespachantes``: priced rentals (non-NULL TOTAL) per agent, model
    and month, each rental credited to its own agent. A group whose totals are
    all NULL reports 0.

    An agent can hold a large share of all rentals. So they are summed per
    agent, model and month first; only these few rows meet the agents, and
    count once for each of the agent's stored rows."""
    return (agent_totals(agent_model_counts(locacao, veiculos), despachantes)
            .orderBy(F.desc("TOTAL"), "ID", "MODELO", "ANO", "MES"))


def rentals_by_agent_as_written(locacao: DataFrame, veiculos: DataFrame,
                                despachantes: DataFrame) -> DataFrame:
    """The agent report with its original always-true agent condition.

    Every rental with a non-NULL agent id pairs with every silver agent row,
    so each agent id receives the company-wide priced count of every model
    and month, times its number of silver rows. The product is formed after
    aggregating both sides: (model, month) counts times per-agent row counts.
    That product is the defined output; the model-month side is bounded by
    models x months and is broadcast only after its size is checked.
    """
    pairs = (_year_month(locacao.where(F.col("IDDESPACHANTE").isNotNull()))
             .groupBy("IDVEICULO", "ANO", "MES").agg(F.count("TOTAL").alias("n"))
             .join(veiculos.select("IDVEICULO", "MODELO"), "IDVEICULO")
             .groupBy("MODELO", "ANO", "MES").agg(F.sum("n").alias("n")))
    agents = despachantes.groupBy(F.col("IDDESPACHANTE").alias("ID")).agg(
        F.count(F.lit(1)).alias("copies"))
    # the size check materialises the small model-month side once; the
    # product then reads it from memory (or recomputes it if it is lost)
    pairs = pairs.persist()
    if pairs.count() <= MODEL_MONTH_BROADCAST_ROWS:
        pairs = F.broadcast(pairs)
    return (agents.crossJoin(pairs)
            .select("ID", "MODELO", "ANO", "MES", (F.col("copies") * F.col("n")).alias("TOTAL"))
            .orderBy(F.desc("TOTAL"), "ID", "MODELO", "ANO", "MES"))


def monthly_revenue(locacao: DataFrame) -> DataFrame:
    """``faturamento``: revenue per month over all silver rentals, oldest first.
    The sum is exact in decimal and cast to double afterwards; a month whose
    totals are all NULL reports NULL."""
    return (_year_month(locacao).groupBy("ANO", "MES")
            .agg(F.sum("TOTAL").cast("double").alias("TOTAL"))
            .orderBy("ANO", "MES"))


def customer_totals(locacao: DataFrame, clientes: DataFrame) -> DataFrame:
    """``rentals_by_customer`` in no order."""
    per_customer = (_year_month(locacao).groupBy("IDCLIENTE", "ANO", "MES")
                    .agg(F.count(F.lit(1)).alias("n")))
    copies = clientes.groupBy("IDCLIENTE").agg(F.count(F.lit(1)).alias("copies"))
    joined = per_customer.join(copies, "IDCLIENTE")
    return joined.select(F.col("IDCLIENTE").alias("ID"), "MES", "ANO", (F.col("n") * F.col("copies")).alias("TOTAL"))


def rentals_by_customer(locacao: DataFrame, clientes: DataFrame) -> DataFrame:
    """``locacaoClientes``: rentals per active customer and month, in the
    column order ID, MES, ANO, TOTAL, sorted by ID, year and month."""
    return customer_totals(locacao, clientes).orderBy("ID", "ANO", "MES")


def keep_containing(df: DataFrame, col: str, term: str) -> DataFrame:
    """Plain case-sensitive substring filter; NULL text never matches."""
    return df.where(F.col(col).contains(term))


def risk_contracts(contratos: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """``contratosRisco``: contracts whose text contains ``term``, by contract
    id descending as text (so "9" precedes "10")."""
    return (keep_containing(contratos, "CONTRATO", term)
            .select(F.col("IDCONTRATO").alias("ID"), "IDCLIENTE")
            .orderBy(F.desc("ID")))
