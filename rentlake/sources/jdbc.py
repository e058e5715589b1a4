"""Partitioned extract of an operational relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract_table(spark: SparkSession, url: str, table: str, *, split_column: str | None = None,
                  lower_bound: int | None = None, upper_bound: int | None = None,
                  num_partitions: int = 1, properties: dict[str, str] | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """Read one source table in ``num_partitions`` parallel range queries.

    ``split_column`` should be the integer primary key; the bounds only shape
    the ranges (rows outside them still land in the first and last range).
    Credentials belong in ``properties`` supplied by the caller.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if split_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        raise ValueError("lower_bound and upper_bound are required with split_column")
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)
