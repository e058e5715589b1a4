"""A wide rental table: each rental with what was true on its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlake.functions.dates import ingest_day
from rentlake.specs import INGEST_DATE


def versions(extracts: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """One row per key with ``versions``: its attributes in order of day, from
    each day on which one changed.

    If several rows share a day, each attribute takes its greatest value. A
    key has at most one version per day, however many rows it has.
    """
    daily = (extracts.groupBy(key, ingest_day(INGEST_DATE).alias("day"))
             .agg(*[F.max(value).alias(name) for name, value in attributes.items()]))
    now = F.struct(*attributes)
    before = F.lag(now).over(Window.partitionBy(key).orderBy("day"))
    changed = daily.withColumn("_same", before.isNotNull() & before.eqNullSafe(now)).where(~F.col("_same"))
    return changed.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("day", *attributes))).alias("versions"))


def add_attributes(rentals: DataFrame, extracts: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """Add attributes of ``key`` as they were on the rental day: from the latest
    extract up to that day, or else from the first. Unknown keys and none give
    nulls. No rental is lost or repeated, since each key has one row here."""
    known = F.filter("versions", lambda v: v["day"] <= F.col("DATALOCACAO"))
    then = F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("versions", F.lit(0)))
    return (rentals.join(versions(extracts, key, attributes), key, "left").withColumn("_then", then)
            .select(*rentals.columns, *[F.col(f"_then.{name}").alias(name) for name in attributes]))
