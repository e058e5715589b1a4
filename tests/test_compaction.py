"""Compaction keeps every row, whatever is appended, repeated or broken off."""

from __future__ import annotations

from pyspark.sql import functions as F
from rentlake.plans.lake import Lake, ingest_days, run_bronze, run_silver, silver_schema
from rentlake.sinks import compaction
from rentlake.sinks.scratch import entries, scratch_dir
from rentlake.sources.tables import RawTables
from tests.conftest import data_dir, spark_rows


def files(spark, path):
    return len(compaction.data_files(spark, path))


def test_days_after_a_compaction_are_added_once(spark):
    raw, lake = RawTables(spark, data_dir("sf0.001")), Lake(scratch_dir(spark, "compacted"))
    days = ingest_days(raw)
    for day in days[:3]:
        run_bronze(spark, raw, lake, [day], ("locacao",), count=False)
        run_silver(spark, lake, [day], ("locacao",), count=False)
    path, schema = lake.path("silver", "locacao"), silver_schema(spark, "locacao")
    before = spark_rows(lake.silver(spark, "locacao"))
    assert files(spark, path) >= 3
    # broken off: merged files without a manifest are no part of the table
    spark.read.parquet(path).write.parquet(f"{path}/{compaction.FOLDER}/broken")
    assert spark_rows(lake.silver(spark, "locacao")) == before
    for _ in range(2):
        compaction.compact_table(spark, path, schema)
        assert files(spark, path) == 1
        assert spark_rows(lake.silver(spark, "locacao")) == before
    # an earlier day again, then later ones
    run_silver(spark, lake, [days[0]], ("locacao",), count=False)
    run_bronze(spark, raw, lake, days[3:], ("locacao",), count=False)
    run_silver(spark, lake, days[3:], ("locacao",), count=False)
    whole = Lake(scratch_dir(spark, "whole"))
    run_bronze(spark, raw, whole, days, ("locacao",), count=False)
    run_silver(spark, whole, days, ("locacao",), count=False)
    assert spark_rows(lake.silver(spark, "locacao")) == spark_rows(whole.silver(spark, "locacao"))
    compaction.compact_table(spark, path, schema)
    assert files(spark, path) == 1
    assert spark_rows(lake.silver(spark, "locacao")) == spark_rows(whole.silver(spark, "locacao"))


def test_large_merged_files_are_not_copied_again(spark):
    path = scratch_dir(spark, "sizes")
    for part in range(4):
        spark.range(part * 20_000, part * 20_000 + 20_000, 1, 1).write.mode("append").parquet(path)
    size = sum(e.bytes for e in entries(spark, path))
    compaction.compact_table(spark, path, "id bigint", target_bytes=size)
    first = compaction.read_manifest(spark, path)
    for part in (4, 5):
        spark.range(part * 20_000, part * 20_000 + 20_000, 1, 1).write.mode("append").parquet(path)
    compaction.compact_table(spark, path, "id bigint", target_bytes=size)
    second = compaction.read_manifest(spark, path)
    assert set(first.files) < set(second.files) and len(second.files) == 2
    assert compaction.read_table(spark, path, "id bigint").agg(F.count("id"), F.count_distinct("id")).first()[:] == (120_000, 120_000)
