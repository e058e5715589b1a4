"""Money text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a point and one or two decimals.
MONEY_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"
MONEY_TYPE = "decimal(10,2)"


def to_money(c: Column | str) -> Column:
    """Money text (``1234.50`` or ``1234``) to ``decimal(10,2)``.

    A comma decimal separator, spaces, empty text or a value too large for the
    type give NULL instead of an error.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY_TYPE))
