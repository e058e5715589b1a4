"""Batch-or-stream checks over raw contract messages, and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import utc_day
from rentlake.functions.messages import encode_message, message_text, object_keys
from rentlake.specs import MESSAGE_FIELDS
from rentlake.streaming.decode import decoded_columns


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with identical non-empty bytes.

    Messages are grouped by the SHA-256 digest and length of their bytes, so
    only 40 bytes per message cross the shuffle instead of whole documents;
    a SHA-256 collision between different messages is treated as impossible.
    """
    keyed = (messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
             .select(F.sha2(F.col("value"), 256).alias("h"), F.length("value").alias("n"),
                     "timestamp", "partition", "offset"))
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return (keyed.groupBy("h", "n")
            .agg(first, F.count(F.lit(1)).alias("copies"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select(F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "copies",
                    F.col("first.timestamp").alias("first_timestamp"), "last_timestamp"))


def late_messages(messages: DataFrame, threshold_days: int = 1) -> DataFrame:
    """Messages whose UTC arrival day is more than ``threshold_days`` after
    the registration day they carry."""
    decoded = messages.select("partition", "offset", "timestamp", *decoded_columns())
    late = F.datediff(F.col("message_day"), F.col("DATACADASTRO"))
    return (decoded.withColumn("message_day", utc_day("timestamp"))
            .where(F.col("DATACADASTRO").isNotNull())
            .select("partition", "offset", "IDCONTRATO", "DATACADASTRO", "message_day",
                    late.alias("days_late"))
            .where(F.col("days_late") > threshold_days))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not a complete contract, with their original bytes.

    ``not_json``: empty, not valid UTF-8, or not exactly one JSON object.
    ``missing_field``: an object lacking one of the four keys (a key present
    with JSON null is present).
    """
    keys = object_keys(message_text("value"))
    missing = None
    for f in MESSAGE_FIELDS:
        lacks = ~F.map_contains_key(keys, f)
        missing = lacks if missing is None else (missing | lacks)
    reason = F.when(keys.isNull(), "not_json").when(missing, "missing_field")
    return (messages.select("partition", "offset", reason.alias("reason"), "value")
            .where(F.col("reason").isNotNull()))


def encode_contracts(documents: DataFrame) -> DataFrame:
    """One keyless message per document row: the four contract fields as a
    UTF-8 JSON object (NULL fields omitted)."""
    return documents.select(F.lit(None).cast("binary").alias("key"),
                            encode_message(*MESSAGE_FIELDS).alias("value"))


def publish(messages: DataFrame, topic: str, format: str = "kafka",
            options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Write messages (``key``, ``value``) to a topic. With ``format="kafka"``
    pass ``kafka.bootstrap.servers`` in ``options``; with a file format the
    messages are appended under ``path`` with the topic name."""
    out = messages.withColumn("topic", F.lit(topic))
    w = out.write.options(**(options or {}))
    if format == "kafka":
        w.format("kafka").option("topic", topic).save()
    else:
        w.mode("append").format(format).save(path)


def read_published(messages: DataFrame) -> DataFrame:
    """Published messages decoded with the message schema, names as sent."""
    from rentlake.functions.messages import decode_message

    m = decode_message("value")
    return messages.select(*[m[f].alias(f) for f in MESSAGE_FIELDS])
