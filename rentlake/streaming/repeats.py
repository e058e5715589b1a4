"""Customers with several risk contracts within 30 days, reported as they arrive.

A contract counts once, from its earliest message on. Spark's state keeps that
time per customer and contract. Each batch then looks at the customers whose
times changed, counts their contracts anew and writes the counts beside those of
earlier batches. The newest count of a contract holds, so a message that arrives
late corrects what was reported before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlake.sinks.files import session_setting
from rentlake.specs import RISK_TERM
from rentlake.streaming.stateful import BATCH, ROCKSDB, STATE_STORE_CONF, read_changelog, risk_alerts

KEYS = ["customer", "IDCONTRATO"]
TIMES = "customer bigint, IDCONTRATO string, time timestamp"
REPORTS = f"{TIMES}, contracts bigint"
HOURS = 30 * 24


def customer_number(text: Column) -> Column:
    """A customer text as a number, spaces around it aside; null if it is none."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))


def first_risk_times(messages: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """When each customer's risk contracts first arrived. Messages without a
    customer or contract number don't count."""
    return (risk_alerts(messages, term).withColumn("customer", customer_number(F.col("IDCLIENTE")))
            .where(F.col("customer").isNotNull() & F.col("IDCONTRATO").isNotNull())
            .groupBy(*KEYS).agg(F.min("timestamp").alias("time")))


def contracts_in_span(times: DataFrame, hours: int = HOURS) -> DataFrame:
    """Adds ``contracts``: the customer's contracts in the hours up to and
    including each one's time."""
    span = Window.partitionBy("customer").orderBy(F.unix_micros("time")).rangeBetween(-hours * 3_600_000_000, 0)
    return times.withColumn("contracts", F.count("*").over(span))


def start_reports(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  processing_time: str = "1 minute", term: str = RISK_TERM) -> StreamingQuery:
    """Keep ``<path>/reports`` up to date while messages arrive. Each batch
    writes only folders of its own number, so repeating it changes nothing."""
    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(f"{batch_id:012d}")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{path}/{name}"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write(changed, "times", batch_id)
        times = read_changelog(changed.sparkSession, f"{path}/times", KEYS, TIMES)
        written = changed.sparkSession.read.schema(f"{TIMES}, {BATCH} string").parquet(f"{path}/times")
        customers = written.where(F.col(BATCH) == f"{batch_id:012d}").select("customer").distinct()
        write(contracts_in_span(times.join(customers, "customer", "left_semi")), "reports", batch_id)

    writer = (first_risk_times(messages, term).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with session_setting(messages.sparkSession, STATE_STORE_CONF, ROCKSDB):
        return writer.start()


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Contracts whose customer had another one in the 30 days before, as known
    now."""
    return (read_changelog(spark, f"{path}/reports", KEYS, REPORTS).where(F.col("contracts") > 1)
            .select(*KEYS, "time", "contracts"))
