"""Copies of the lake for readers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.plans.lake import Lake, per_table
from rentlake.plans.runs import build_lake, lake_tables
from rentlake.sinks.files import parquet_format, write_table
from rentlake.sinks.scratch import data_files

FIXED_LENGTH = "FIXED_LEN_BYTE_ARRAY"


def fixed_length_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that every Parquet file under ``path`` stores as fixed-length
    byte arrays. Only the schemas in the files' footers are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = data_files(spark, path)
    footers = jvm.org.apache.parquet.hadoop.ParquetFileReader.readAllFootersInParallel(conf, files, True)
    common = None
    for footer in footers:
        columns = footer.getParquetMetadata().getFileMetaData().getSchema().getColumns()
        fixed = {c.getPath()[0] for c in columns if c.getPrimitiveType().getPrimitiveTypeName().name() == FIXED_LENGTH}
        common = fixed if common is None else common & fixed
    return common or set()


def export_tables(tables: dict[str, DataFrame], target: Lake) -> None:
    """Write each table to the target's ``export`` layer in the legacy Parquet
    layout, replacing an earlier export."""
    spark = next(iter(tables.values())).sparkSession
    with parquet_format(spark, legacy=True):
        per_table(lambda name: write_table(tables[name], target.path("export", name), codec=None), list(tables))


def legacy_parquet_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all silver and gold tables for engines that read decimals only as
    fixed-length byte arrays, and report how each decimal column was stored."""
    lake = build_lake(spark, source_dir, "export")
    tables = {name: spark.read.parquet(path) for name, (path, _) in lake_tables(lake).items()}
    export_tables(tables, lake)

    def report(name: str) -> tuple[str, int, int, int]:
        path = lake.path("export", name)
        stored = spark.read.parquet(path)
        decimals = {f.name for f in stored.schema if isinstance(f.dataType, T.DecimalType)}
        return name, stored.count(), len(decimals), len(decimals & fixed_length_columns(spark, path))

    return spark.createDataFrame(per_table(report, list(tables)),
                                 "table_name string, rows bigint, decimal_columns int, legacy_columns int")
