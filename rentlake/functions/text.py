"""Text helpers: pseudonymisation, trimming, name casing, PII patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An 11-digit run not touching other digits (a bare taxpayer number), or the
# punctuated form ddd.ddd.ddd-dd.
TAXPAYER_NUMBER_PATTERN = r"(^|[^0-9])[0-9]{11}([^0-9]|$)|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymize(c: Column | str) -> Column:
    """Unsalted MD5 of the UTF-8 text as stored: 32 lower-case hex digits.

    NULL stays NULL. This is pseudonymisation, not anonymisation: an 11-digit
    number can be recovered by enumeration.
    """
    return F.md5(_col(c).cast("string"))


def trim_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces at both ends (other whitespace is kept)."""
    return F.trim(_col(c))


def uppercase_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name in one projection."""
    return df.toDF(*[name.upper() for name in df.columns])


def carries_taxpayer_number(c: Column | str) -> Column:
    """True when the text contains a taxpayer number; NULL text gives false."""
    return F.coalesce(_col(c).rlike(TAXPAYER_NUMBER_PATTERN), F.lit(False))


#: One taxpayer number, without what stands around it.
TAXPAYER_NUMBER = r"(?<![0-9])[0-9]{11}(?![0-9])|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"


def mask_taxpayer_numbers(c: Column | str) -> Column:
    """Replace each taxpayer number in a text by the digest of its 11 digits,
    from left to right. Equal people keep equal digests, here and in columns
    that ``pseudonymize`` treats."""
    text = _col(c)
    digests = F.transform(F.regexp_extract_all(text, F.lit(TAXPAYER_NUMBER), F.lit(0)),
                          lambda n: pseudonymize(F.regexp_replace(n, "[.-]", "")))
    between = F.split(text, TAXPAYER_NUMBER)
    joined = F.array_join(F.zip_with(between, digests, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(TAXPAYER_NUMBER), joined).otherwise(text)
