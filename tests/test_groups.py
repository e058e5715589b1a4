"""Rows without an equal stay where they are; the others are combined as ever."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlake.operators.audit import sightings
from rentlake.operators.latest import current_view
from rentlake.sinks import groups
from tests.conftest import spark_rows
from tests.test_plans import plan


def rows_of(spark):
    """2,000 rows, of which 20 repeat, and a null key."""
    df = spark.range(0, 2000, 1, 4).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("v"),
                                           F.lit("20220103").alias("ingest_date"))
    return df.unionByName(df.where("k % 100 = 0 or k is null"))


def test_only_repeated_rows_are_shuffled(spark, monkeypatch):
    df = rows_of(spark)
    expected = spark_rows(df.distinct())
    monkeypatch.setattr(groups, "LEAST_TASK_ROWS", 1)
    found = groups.distinct_rows(df)
    assert spark_rows(found) == expected
    assert plan(found).count("Exchange hashpartitioning") >= 1
    marked = groups.mark_keys(df, df.where("k % 100 = 0"), ["k"], 19, "_known")
    assert marked.where("_known").count() < 100 and marked.where("_known and k % 100 = 0").count() == 38
    # without repeats nothing is left to compare
    assert "Exchange" not in plan(groups.distinct_rows(df.where("k % 100 = 1")))


def test_too_many_repeats_are_compared_as_a_whole(spark, monkeypatch):
    df = rows_of(spark)
    monkeypatch.setattr(groups, "LEAST_TASK_ROWS", 1)
    monkeypatch.setattr(groups, "MOST_SHARED", 5)
    assert spark_rows(groups.distinct_rows(df)) == spark_rows(df.distinct())


def test_large_tables_give_the_same_versions_and_sightings(spark, monkeypatch):
    later = spark.createDataFrame([(5, "y", "20220104"), (None, "y", "20220104"), (3000, "y", "unknown"), (5, "x", "20220105")],
                                  "k bigint, v string, ingest_date string")
    df = rows_of(spark).unionByName(later)
    ways = {"current": lambda: current_view(df, ["k"], lambda rows: rows, ["k", "v"]), "seen": lambda: sightings(df)}
    expected = {name: spark_rows(way()) for name, way in ways.items()}
    monkeypatch.setattr(groups, "LEAST_TASK_ROWS", 1)
    assert {name: spark_rows(way()) for name, way in ways.items()} == expected


def test_hashes_are_no_longer_than_the_rows_need(spark):
    ids = spark.range(100_000)
    for rows, bits in ((100_000, 40), (1 << 35, 46)):
        least, most, different = ids.select(groups.short_hash(["id"], rows).alias("h")).agg(F.min("h"), F.max("h"), F.count_distinct("h")).first()
        assert 0 <= least and 1 << (bits - 1) <= most < 1 << bits
        assert different == 100_000
