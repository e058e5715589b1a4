"""Stored rows that are compared with a day's rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlake.sinks import files


def test_many_keys_still_narrow_the_history(spark, monkeypatch):
    history = spark.range(200_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), (F.col("id") % 7).alias("v"))
    today = history.where("k % 40 = 0 or k is null").withColumn("v", F.lit(1).cast("bigint"))
    monkeypatch.setattr(files, "KEY_FILTER_MAX_KEYS", 10)
    found = files.history_candidates(today, history, ["k"])
    assert found.columns == history.columns
    # every row with one of today's keys, the null key included, and few others
    assert found.where("k % 40 = 0 or k is null").count() == 5_000
    assert found.count() < 30_000
