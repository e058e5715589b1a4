"""Date conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Epoch milliseconds as text: an optional minus sign followed by ASCII digits.
EPOCH_MS_PATTERN = r"^-?[0-9]+\z"
# A day-first date: two-digit day, two-digit month, four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "dd/MM/yyyy"
# An ingest day: yyyyMMdd.
INGEST_DAY_PATTERN = r"^[0-9]{8}\z"
INGEST_DAY_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_date(c: Column | str) -> Column:
    """Epoch milliseconds (text or integer) to a date in UTC.

    The result is floor(ms / 86,400,000) days after 1970-01-01, so negative
    values (births before 1970) work and the session time zone plays no part.
    Text that is not an optional minus sign followed by digits gives NULL.
    """
    text = _col(c).cast("string")
    ms = text.try_cast("bigint")
    days = F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")
    return F.when(text.rlike(EPOCH_MS_PATTERN), F.date_from_unix_date(days))


def parse_day_first(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; anything else (7/3/2021, 31/02/2021,
    ISO dates, empty text, year 0000) gives NULL and never raises."""
    text = _col(c)
    return F.when(
        text.rlike(DAY_FIRST_PATTERN) & (F.substring(text, 7, 4) != F.lit("0000")),
        F.try_to_date(text, DAY_FIRST_FORMAT),
    )


def ingest_day(c: Column | str) -> Column:
    """An ``ingest_date`` text (yyyyMMdd) as a date; malformed text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(INGEST_DAY_PATTERN),
                  F.try_to_date(text, INGEST_DAY_FORMAT))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days in the calendar month given by year and month."""
    first = F.make_date(year, month, F.lit(1))
    return F.dayofmonth(F.last_day(first))
