"""Stateless decoding of contract messages, identical for batch and stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import parse_day_first, utc_day
from rentlake.functions.messages import decode_message, message_text
from rentlake.specs import MESSAGE_FIELDS

DECODED_COLUMNS = ("IDCLIENTE", "IDCONTRATO", "DATACADASTRO", "CONTRATO")


def decode_message_texts(messages: DataFrame) -> DataFrame:
    """partition, offset and the four message fields as text, before any date
    parsing (lower-case names as sent)."""
    m = decode_message("value")
    return messages.select("partition", "offset", *[m[f].alias(f) for f in MESSAGE_FIELDS])


def decoded_columns(value: str = "value") -> list:
    """The decoded contract columns (upper-case names, parsed date)."""
    m = decode_message(value)
    return [m["idcliente"].alias("IDCLIENTE"), m["idcontrato"].alias("IDCONTRATO"),
            parse_day_first(m["datacadastro"]).alias("DATACADASTRO"),
            m["contrato"].alias("CONTRATO")]


def decode_contracts(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset and the four contract columns.

    Missing keys give NULL, extra keys are ignored, keys match
    case-sensitively, and a value that is not a decodable JSON object gives
    four NULLs. Duplicate sends stay separate rows.
    """
    return messages.select("partition", "offset", *decoded_columns())


def with_message_day(messages: DataFrame) -> DataFrame:
    """Adds ``message_day`` (UTC day of the message timestamp) and the same
    day as yyyyMMdd text in ``ingest_date``."""
    return messages.withColumns({
        "message_day": utc_day("timestamp"),
    }).withColumn("ingest_date", F.date_format("message_day", "yyyyMMdd"))


def corrupt_record(value: str = "value") -> F.Column:
    """The original message when it did not decode: the text itself, or
    ``base64:`` and the bytes when they are not valid UTF-8."""
    m = decode_message(value)
    failed = m["idcliente"].isNull() & m["idcontrato"].isNull() & \
        m["datacadastro"].isNull() & m["contrato"].isNull()
    text = message_text(value)
    original = F.coalesce(text, F.concat(F.lit("base64:"), F.base64(F.col(value))))
    return F.when(failed & F.col(value).isNotNull(), original)
