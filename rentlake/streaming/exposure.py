"""What customers with a risk contract have at stake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.operators.analytics import customer_revenue, open_rentals
from rentlake.specs import BUSINESS_END_DATE, RISK_TERM
from rentlake.streaming.stateful import risk_alerts


def customer_exposure(rentals: DataFrame, customers: DataFrame, as_of: str = BUSINESS_END_DATE) -> DataFrame:
    """One row per customer id in either table: whether it is ``known``, and its
    rentals, revenue and open rentals."""
    ids = customers.select(F.col("IDCLIENTE").alias("customer"), F.lit(True).alias("known")).distinct()
    revenue = customer_revenue(rentals).select(F.col("IDCLIENTE").alias("customer"), "rentals", "revenue")
    opened = open_rentals(rentals, as_of).groupBy(F.col("IDCLIENTE").alias("customer")).agg(F.count(F.lit(1)).alias("open_rentals"))
    return ids.join(revenue, "customer", "full").join(opened, "customer", "left")


def risk_exposure(messages: DataFrame, exposure: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """One row per risk message with its customer's exposure. A customer text
    that is no number, or an id without rentals, has none."""
    text = F.trim("IDCLIENTE")
    alerts = risk_alerts(messages, term).select(
        "partition", "offset", "IDCONTRATO", F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")).alias("customer"))
    return alerts.join(exposure, "customer", "left").select(
        "partition", "offset", "IDCONTRATO", "customer", F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"),
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"), "revenue")
