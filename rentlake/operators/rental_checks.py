"""Checks of rentals against each other and against what was agreed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.dates import epoch_ms_to_date
from rentlake.specs import BUSINESS_END_DATE, INGEST_DATE

RENTAL = ("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO")
CONTRACT_TYPE = r"(?s)^.*?Tipo de Contrato: *(\p{L}*)"


def double_booked(rentals: DataFrame, period_end: str = BUSINESS_END_DATE) -> DataFrame:
    """Rentals that share a day with another rental of the same vehicle, and
    with how many.

    A rental covers its start day through the day before its return, at least
    the start day; an open one runs through ``period_end``. The others that
    overlap it are those that start by its last day, less those that end
    before its first. Both are running counts over the vehicle's first and
    last days, so rentals are never paired.
    """
    start = F.col("DATALOCACAO")
    last = F.greatest(start, F.coalesce(F.date_sub("DATAENTREGA", 1), F.lit(period_end).cast("date")))
    covered = (rentals.where(start.isNotNull() & F.col("IDVEICULO").isNotNull()).groupBy(*RENTAL)
               .agg(F.min(start).alias("first_day"), F.max(last).alias("last_day")))
    ends = covered.withColumn("end", F.explode(F.array(F.lit(0), F.lit(1))))
    day = F.when(F.col("end") == 0, F.col("first_day")).otherwise(F.col("last_day"))
    upto = Window.partitionBy("IDVEICULO").orderBy("day", "end")
    counted = ends.withColumn("day", day).withColumn("others", F.when(
        F.col("end") == 1, F.sum(1 - F.col("end")).over(upto) - 1).otherwise(-F.sum("end").over(upto)))
    return (counted.groupBy(*RENTAL, "first_day", "last_day").agg(F.sum("others").alias("clashes"))
            .where(F.col("clashes") > 0))


def expired_licences(rentals: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals that began after the customer's licence had run out. The latest
    expiry in any extract counts, so a renewal seen later clears earlier
    rentals."""
    until = (customers.groupBy("IDCLIENTE").agg(F.max(epoch_ms_to_date("VALIDADECNH")).alias("licence_until")))
    return (rentals.select("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "DATALOCACAO").distinct()
            .join(until, "IDCLIENTE").where(F.col("DATALOCACAO") > F.col("licence_until"))
            .select("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "DATALOCACAO", "licence_until",
                    F.datediff("DATALOCACAO", "licence_until").alias("days_expired")))


def rate_differences(rentals: DataFrame, rate_periods: DataFrame, discounts: DataFrame) -> DataFrame:
    """Closed rentals whose total is not the daily rate of the rental day times
    the days rented (at least one), less the discount, cut to whole cents.

    A rental before a vehicle's first known rate takes that rate. The latest
    discount counts, the largest of several on one day. Rentals without a rate
    are left out.
    """
    lasting = rate_periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    first = F.row_number().over(Window.partitionBy("IDVEICULO").orderBy("valid_from")) == 1
    periods = lasting.select(F.col("IDVEICULO").alias("_vehicle"), F.col("DIARIA").alias("rate"), "valid_to",
                             F.when(~first, F.col("valid_from")).alias("since"))
    latest = (discounts.groupBy(F.col("IDLOCACAO").alias("_rental"))
              .agg(F.max(F.struct(INGEST_DATE, F.coalesce("PERCENTUAL", F.lit(0)).alias("discount")))["discount"].alias("discount")))
    closed = rentals.select(*RENTAL, "DATALOCACAO", "DATAENTREGA", "TOTAL").dropna(
        subset=["DATALOCACAO", "DATAENTREGA", "TOTAL"]).distinct()
    day = F.col("DATALOCACAO")
    rated = (closed.join(periods, (F.col("IDVEICULO") == F.col("_vehicle"))
                         & (F.col("since").isNull() | (F.col("since") <= day))
                         & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
             .where(F.col("rate").isNotNull())
             .join(latest, F.col("IDLOCACAO") == F.col("_rental"), "left")
             .withColumns({"days": F.greatest(F.datediff("DATAENTREGA", "DATALOCACAO"), F.lit(1)),
                           "discount": F.coalesce("discount", F.lit(0)).cast("int")}))
    cents = F.expr("(CAST(rate * 100 AS BIGINT) * days * (100 - discount)) DIV 100")
    expected = (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(20,2)")
    return (rated.withColumn("expected", expected).where(F.col("TOTAL") != F.col("expected"))
            .select(*RENTAL, "rate", "days", "discount", "TOTAL", "expected",
                    (F.col("TOTAL") - F.col("expected")).cast("decimal(20,2)").alias("difference")))


def risk_mismatches(contracts: DataFrame, term: str) -> DataFrame:
    """Contracts that the search for ``term`` reports though their text states
    another type, or the reverse. The type is the word after the first
    ``Tipo de Contrato:``."""
    stated = F.regexp_extract("CONTRATO", CONTRACT_TYPE, 1)
    return (contracts.where(F.col("CONTRATO").isNotNull())
            .withColumns({"declared_type": F.lower(F.when(stated != "", stated)),
                          "reported": F.col("CONTRATO").contains(term)})
            .where(F.col("reported") != F.coalesce(F.col("declared_type") == "risco", F.lit(False)))
            .select("source", "IDCONTRATO", "IDCLIENTE", "declared_type", "reported"))
