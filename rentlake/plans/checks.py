"""Jobs that look for rentals and contracts that somebody should look into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import rental_checks
from rentlake.plans import current, layers
from rentlake.sources.tables import RawTables
from rentlake.specs import RISK_TERM
from rentlake.streaming.jobs import decode_contracts


def double_booked_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals during which the same vehicle was also rented to someone else."""
    return rental_checks.double_booked(current.current_rentals(spark, source_dir))


def expired_licence_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals handed out after the customer's driving licence had expired."""
    return rental_checks.expired_licences(current.current_rentals(spark, source_dir),
                                          RawTables(spark, source_dir).clientes())


def vehicle_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals whose total differs from rate, days and discount."""
    return rental_checks.rate_differences(current.current_rentals(spark, source_dir),
                                          current.vehicle_rate_history(spark, source_dir),
                                          RawTables(spark, source_dir).table("descontos"))


def risk_report_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts for which the risk report's text search and the stated
    contract type disagree."""
    documents = layers.silver_contracts(spark, source_dir).withColumn("source", F.lit("documents"))
    messages = decode_contracts(spark, source_dir).withColumn("source", F.lit("messages"))
    columns = ("source", "IDCONTRATO", "IDCLIENTE", "CONTRATO")
    return rental_checks.risk_mismatches(documents.select(*columns).unionByName(messages.select(*columns)), RISK_TERM)
