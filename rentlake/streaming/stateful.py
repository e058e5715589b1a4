"""Stateful streaming aggregates over decoded contract messages.

Aggregates run in update mode without a watermark: state is one row per
group (per registration day, per arrival day, per hour, per contract
number), kept in the checkpointed state store across batches and restarts.
Each batch's updated groups are appended to a changelog table partitioned by
batch id (a replayed batch replaces its own partition); the current result is
the latest changelog row of every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlake.functions.dates import utc_day
from rentlake.operators.latest import latest_rows
from rentlake.sinks.files import session_setting
from rentlake.sinks.scratch import list_names, path_exists
from rentlake.specs import RISK_TERM
from rentlake.streaming.decode import decoded_columns

BATCH = "batch"


def is_risk(term: str = RISK_TERM) -> F.Column:
    return F.coalesce(F.col("CONTRATO").contains(term), F.lit(False))


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Decoded contract columns plus the message's partition, offset and
    timestamp."""
    return messages.select("partition", "offset", "timestamp", *decoded_columns())


def daily_risk_counts(messages: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """Risk messages per registration day (NULL day is its own group)."""
    return (decoded_stream(messages).where(is_risk(term))
            .groupBy("DATACADASTRO").agg(F.count(F.lit(1)).alias("TOTAL")))


def contracts_per_arrival_day(messages: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """Messages, decodable messages and risk messages per UTC arrival day."""
    return (decoded_stream(messages).groupBy(utc_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("IDCONTRATO").alias("decoded"),
                 F.count_if(is_risk(term)).alias("risk")))


def hourly_contract_counts(messages: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """Messages and risk messages per one-hour window of message time,
    aligned on the UTC hour."""
    return (decoded_stream(messages).groupBy(F.window("timestamp", "1 hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_risk(term)).alias("risk"))
            .select(F.col("window.start").alias("window_start"), "messages", "risk"))


def earliest_per_contract(messages: DataFrame) -> DataFrame:
    """Where each contract number's earliest message by (timestamp, partition,
    offset) lies; later re-sends, however late, lose to it. State grows with
    the contract numbers, so it holds places, not texts (see ``messages_at``)."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("m")
    return (decoded_stream(messages).where(F.col("IDCONTRATO").isNotNull())
            .groupBy("IDCONTRATO").agg(first)
            .select("IDCONTRATO", "m.partition", "m.offset"))


def messages_at(places: DataFrame, messages: DataFrame) -> DataFrame:
    """The decoded messages at the given places of the topic, one for each."""
    found = (messages.join(places.select("partition", "offset"), ["partition", "offset"], "left_semi")
             .dropDuplicates(["partition", "offset"]))
    return found.select(*decoded_columns(), "partition", "offset")


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on disk and only its working set in memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_changelog(aggregate: DataFrame, path: str, checkpoint: str,
                    available_now: bool = False,
                    processing_time: str = "1 minute", large_state: bool = False) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog table.
    ``large_state`` keeps its groups on disk instead of in memory."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(f"{batch_id:012d}"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))

    writer = (aggregate.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    if not large_state:
        return writer.start()
    # a query takes the setting over when it starts
    with session_setting(aggregate.sparkSession, STATE_STORE_CONF, ROCKSDB):
        return writer.start()


SNAPSHOTS = "_snapshots"


def _batches(spark: SparkSession, path: str) -> list[str]:
    return [n.split("=", 1)[1] for n in list_names(spark, path) if n.startswith(f"{BATCH}=")]


def _latest_snapshot(spark: SparkSession, path: str) -> str | None:
    done = [n.split("=", 1)[1] for n in list_names(spark, f"{path}/{SNAPSHOTS}")
            if n.startswith("through=")
            and path_exists(spark, f"{path}/{SNAPSHOTS}/{n}/_SUCCESS")]
    return max(done) if done else None


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str],
                   schema: str | None = None) -> DataFrame:
    """The current result of a changelog: each group's row from its latest
    batch. When a compacted snapshot exists, only the batches after it are
    read besides the snapshot (the batch filter prunes partitions)."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} string")
    snap = _latest_snapshot(spark, path)
    log = reader.parquet(path)
    if snap is not None:
        log = log.where(F.col(BATCH) > F.lit(snap))
        base = spark.read.schema(log.schema).parquet(f"{path}/{SNAPSHOTS}/through={snap}")
        log = base.unionByName(log)
    return latest_rows(log, keys, BATCH, null_keys=True).drop(BATCH)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str],
                      schema: str | None = None) -> str | None:
    """Fold every batch written so far into a new snapshot directory
    (``_snapshots/through=<last batch>``) holding one row per group. The
    changelog itself is never rewritten, so a running query keeps appending
    safely and a failed compaction leaves no partial snapshot in use (only
    snapshots with a success marker are read). Returns the batch folded up
    to, or None when there is nothing new."""
    batches = _batches(spark, path)
    if not batches:
        return None
    last = max(batches)
    if last == _latest_snapshot(spark, path):
        return None
    reader = spark.read.schema(f"{schema}, {BATCH} string") if schema else spark.read
    through = reader.parquet(path).where(F.col(BATCH) <= F.lit(last))
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        base = spark.read.schema(through.schema).parquet(f"{path}/{SNAPSHOTS}/through={snap}")
        through = base.unionByName(through.where(F.col(BATCH) > F.lit(snap)))
    folded = latest_rows(through, keys, BATCH, null_keys=True)
    folded.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/through={last}")
    return last


def risk_alerts(messages: DataFrame, term: str = RISK_TERM) -> DataFrame:
    """One alert row per risk message, as soon as it arrives (stateless)."""
    return (decoded_stream(messages).where(is_risk(term))
            .select("partition", "offset", "IDCONTRATO", "IDCLIENTE", "DATACADASTRO",
                    "timestamp"))


def start_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Append a stateless stream to a Parquet sink; the file sink's own
    metadata log makes replays exactly-once."""
    writer = (rows.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
