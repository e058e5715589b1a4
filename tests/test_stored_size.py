"""Merging days and loading the lake neither stores nor shuffles rows again."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from rentlake.operators.history import new_rows
from rentlake.sinks import files
from tests.test_plans import plan


def test_new_rows_are_found_in_one_shuffle(spark):
    df = spark.range(50).select(F.col("id").alias("k"), (F.col("id") % 5).alias("v"))
    assert plan(new_rows(df, df.where("k > 9"))).count("Exchange hashpartitioning") == 1


def test_rows_of_a_large_day_stay_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(files, "OWN_FILE_ROWS", 10)
    df = spark.range(0, 1000, 1, 4).select("id", F.when(F.col("id") < 900, "a").when(F.col("id") < 990, "b").alias("day"))
    dealt = files.deal_by(df, "day")
    assert sorted(map(tuple, dealt.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    path = f"{tempfile.mkdtemp(prefix='rentlake-days-')}/days"
    files.write_snapshot(df, path, "day")
    assert spark.read.parquet(f"{path}/day=a").select(F.input_file_name()).distinct().count() == 4
