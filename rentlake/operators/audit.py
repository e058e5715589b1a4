"""Where rows went on their way into the lake, and what its columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.functions.dates import ingest_day
from rentlake.sinks.groups import by_group
from rentlake.specs import INGEST_DATE

#: Longer texts are counted by digest, so that they are not shuffled.
DIGEST_ABOVE = 64


def reconcile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """What became of each day's raw rows.

    ``cleaned`` are the rows of ``raw`` that the silver rule keeps, with their
    ``ingest_date``. A distinct cleaned row is new on its first day; all its
    other occurrences are ``repeated``. Per day, ``raw_rows`` is the sum of
    ``filtered``, ``repeated`` and ``new_rows``, in whatever order days came.
    """
    columns = [c for c in cleaned.columns if c != INGEST_DATE]
    first_days = cleaned.groupBy(*columns).agg(F.min(INGEST_DATE).alias(INGEST_DATE))
    counts = None
    for name, rows in (("raw_rows", raw), ("kept", cleaned), ("new_rows", first_days)):
        one = rows.groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias(name))
        counts = one if counts is None else counts.unionByName(one, allowMissingColumns=True)
    total = {n: F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("raw_rows", "kept", "new_rows")}
    return (counts.groupBy(INGEST_DATE).agg(*total.values())
            .select(INGEST_DATE, "raw_rows", (F.col("raw_rows") - F.col("kept")).alias("filtered"),
                    (F.col("kept") - F.col("new_rows")).alias("repeated"), "new_rows"))


def as_number(column: T.StructField) -> F.Column | None:
    """A whole number for each value of a column, no two values having the same;
    None if the column's type has none."""
    value, kind = F.col(f"`{column.name}`"), column.dataType
    if isinstance(kind, T.IntegralType):
        return value.cast("bigint")
    if isinstance(kind, T.DateType):
        return F.unix_date(value).cast("bigint")
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (value * F.lit(10 ** kind.scale)).cast("bigint")
    return None


def as_short_text(name: str) -> F.Column:
    """A column's values as text, long ones by their digest."""
    text = F.col(f"`{name}`").cast("string")
    # longer than any text kept as it is, so the two cannot be mistaken
    return F.when(F.length(text) > DIGEST_ABOVE, F.concat(F.lit("#"), F.sha2(text, 256))).otherwise(text)


def profile_values(df: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """``column_profile`` of columns whose ``values`` have one type. All are
    counted in one pass over the table."""
    counted = (df.select(F.posexplode(F.array(*values.values())).alias("place", "value"))
               .groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")))
    none = df.sparkSession.createDataFrame([(i, None, 0) for i in range(len(values))], counted.schema)
    filled = F.col("value").isNotNull()
    names = F.array(*map(F.lit, values))
    return (counted.unionByName(none).groupBy("place")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("nulls"),
                 F.count("value").alias("distinct_values"),
                 F.coalesce(F.max(F.when(filled, F.col("n"))), F.lit(0)).alias("top_rows"))
            .select(F.element_at(names, F.col("place") + 1).alias("column_name"), "rows", "nulls", "distinct_values", "top_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``rows``, ``nulls``, exact ``distinct_values``, and
    ``top_rows``, the number of rows with the most frequent value (0 if all are
    null). An empty table has a row of zeros per column.

    Numbers and dates are counted as whole numbers, which takes far less time
    than counting them as text.
    """
    numbers = {c.name: n for c in df.schema if (n := as_number(c)) is not None}
    texts = {c: as_short_text(c) for c in df.columns if c not in numbers}
    return reduce(DataFrame.unionByName, [profile_values(df, values) for values in (numbers, texts) if values])


def sightings(cleaned: DataFrame) -> DataFrame:
    """The distinct rows of ``cleaned`` with the first and last day of each."""
    columns = [c for c in cleaned.columns if c != INGEST_DATE]
    day = ingest_day(INGEST_DATE)
    return by_group(cleaned, columns, lambda rows: rows.groupBy(*columns).agg(F.min(day).alias("first_seen"), F.max(day).alias("last_seen")),
                    lambda rows: rows.select(*columns, day.alias("first_seen"), day.alias("last_seen")))


def merge_sightings(stored: DataFrame) -> DataFrame:
    """One row for each distinct row of several ``sightings``. Since only the
    earliest and latest day count, days may repeat and come in any order."""
    columns = [c for c in stored.columns if c not in ("first_seen", "last_seen")]
    return by_group(stored, columns, lambda rows: rows.groupBy(*columns).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")), lambda rows: rows.select(*columns, "first_seen", "last_seen"))
