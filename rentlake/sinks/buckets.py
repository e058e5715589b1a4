"""Tables stored in buckets by a key, so that Spark need not deal them out again.

Rows with equal keys lie in the same bucket. Grouping by the key, and joining two
tables with the same number of buckets by it, then work on each bucket where it
is. The bucketing is part of the table in the catalog; reading the files by their
path loses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def append_rows(rows: DataFrame, table: str, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Append to the table, which is created at ``path`` if it is absent. Each
    append leaves a file per bucket at most."""
    (rows.repartition(buckets, key).write.format("parquet").mode("append").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def _same(left: str, right: str) -> Column:
    """Equal or both null, as one expression over both sides, so that it does
    not become a join key beside the buckets' own."""
    return F.coalesce(F.col(left) == F.col(right), F.col(left).isNull() & F.col(right).isNull())


def rows_not_stored(today: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``today`` that ``stored`` doesn't hold; nulls are
    equal. Today's rows are dealt out by the key, the stored ones stay in place.
    The few rows with a null key are compared as a whole."""
    names: Sequence[str] = stored.columns
    fresh = today.select(*names).distinct()
    keyed = fresh.where(F.col(key).isNotNull()).alias("today").join(
        stored.alias("stored"), [F.col(f"today.{key}") == F.col(f"stored.{key}"),
                                 *[_same(f"today.{c}", f"stored.{c}") for c in names if c != key]], "left_anti")
    return keyed.unionByName(fresh.where(F.col(key).isNull()).subtract(stored.where(F.col(key).isNull())))


def merge_rows(today: DataFrame, table: str, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Append what is new today. Running a day again adds nothing."""
    spark: SparkSession = today.sparkSession
    new = rows_not_stored(today, spark.table(table), key) if spark.catalog.tableExists(table) else today.distinct()
    append_rows(new, table, key, path, buckets)
