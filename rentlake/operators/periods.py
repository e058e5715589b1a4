"""Validity periods (slowly changing history) from daily extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(df: DataFrame, key: str, value: Column, day: Column,
                     value_name: str) -> DataFrame:
    """Periods during which each key held each value.

    The distinct (key, day, value) triples are ordered by day, then value
    with NULL first. A period starts at the first triple and wherever the
    value differs from the previous triple's (NULL equals NULL). ``valid_from``
    is its first day, ``valid_to`` the next period's ``valid_from`` (NULL for
    the last), and ``is_current`` marks the open period.

    Deduplicating first bounds each key's window by its number of distinct
    (day, value) pairs, not by its number of rows, so a heavily repeated key
    does not make a large window partition.
    """
    pairs = df.select(F.col(key), day.alias("day"), value.alias(value_name)).distinct()
    order = Window.partitionBy(key).orderBy(F.col("day"), F.col(value_name).asc_nulls_first())
    prev = F.lag(F.struct(F.col(value_name).alias("v"))).over(order)
    starts = pairs.withColumn(
        "_start", prev.isNull() | ~prev["v"].eqNullSafe(F.col(value_name))
    ).where("_start")
    return (starts
            .withColumn("valid_to", F.lead("day").over(order))
            .select(F.col(key), F.col(value_name), F.col("day").alias("valid_from"),
                    F.col("valid_to"), F.col("valid_to").isNull().alias("is_current")))
