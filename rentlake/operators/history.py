"""Silver history: whole-row deduplication and merging a day into history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.specs import INGEST_DATE


class SchemaDriftError(ValueError):
    """Today's rows and the stored history disagree on columns or types."""


def deduplicate(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal. Runs as a partial (map-side)
    aggregation followed by a final one, so repeated rows collapse before the
    shuffle."""
    return df.distinct()


def drop_ingest_date(df: DataFrame) -> DataFrame:
    return df.drop(INGEST_DATE)


def check_schema(expected: T.StructType, actual: T.StructType) -> None:
    """Raise unless both schemas hold the same column names with the same
    types (order may differ)."""
    e = {f.name: f.dataType for f in expected.fields}
    a = {f.name: f.dataType for f in actual.fields}
    if e != a:
        raise SchemaDriftError(f"schema drift: expected {e}, found {a}")


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order the columns of ``df`` like ``schema`` after checking the types."""
    check_schema(schema, df.schema)
    return df.select(*[f.name for f in schema.fields])


def merge_history(today: DataFrame, history: DataFrame) -> DataFrame:
    """The merged history: every distinct row of today and history, columns
    matched by name."""
    return today.unionByName(align(history, today.schema)).distinct()


def new_rows(today: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct rows of ``today`` absent from ``history`` (EXCEPT DISTINCT,
    NULL-safe). Appending them to the history gives ``merge_history`` without
    rewriting or deleting anything already stored. Both sides meet in one
    grouping, so every row is shuffled once."""
    both = (align(today, history.schema).withColumn("_stored", F.lit(False))
            .unionByName(history.withColumn("_stored", F.lit(True))))
    return both.groupBy(*history.columns).agg(F.max("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored")
