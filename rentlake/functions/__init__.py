"""Column expressions shared by every layer. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from rentlake.functions.dates import (
    days_in_month, epoch_ms_to_date, ingest_day, parse_day_first, utc_day)
from rentlake.functions.money import to_money
from rentlake.functions.text import (
    carries_taxpayer_number, pseudonymize, trim_spaces, uppercase_names)
from rentlake.functions.messages import decode_message, encode_message, message_text

__all__ = [
    "carries_taxpayer_number", "days_in_month", "decode_message", "encode_message",
    "epoch_ms_to_date", "ingest_day", "message_text", "parse_day_first", "pseudonymize",
    "to_money", "trim_spaces", "uppercase_names", "utc_day",
]
