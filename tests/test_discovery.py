"""Keys and references found in tables against a plain search over all sets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from pyspark.sql import functions as F

from rentlake.operators import discovery
from rentlake.plans import quality
from tests.conftest import data_dir

TABLES = ("clientes", "despachantes", "veiculos", "locacao", "descontos")


def plain_search(tables):
    """``tables``: name -> (columns, types, distinct rows as tuples)."""
    found, single = set(), []
    for name, (columns, _, rows) in tables.items():
        day = columns.index("ingest_date")
        others = sorted(c for c in columns if c != "ingest_date")
        keys = []
        for width in (1, 2, 3):
            for chosen in combinations(others, width):
                if not rows or any(set(k) <= set(chosen) for k in keys):
                    continue
                at = [columns.index(c) for c in chosen]
                seen = Counter((r[day], *[r[i] for i in at]) for r in rows)
                n = sum(x for x in seen.values() if x > 1)
                if n * 200 <= len(rows):
                    keys.append(chosen)
                    found.add(("key", name, ",".join(chosen), None, len(rows), n))
        single += [(name, k[0]) for k in keys if len(k) == 1]
    for parent, key in single:
        at = tables[parent][0].index(key)
        known = {r[at] for r in tables[parent][2]}
        for name, (columns, types, rows) in tables.items():
            for i, column in enumerate(columns):
                if name == parent or column == "ingest_date" or not rows or types[i] != tables[parent][1][at]:
                    continue
                n = sum(r[i] is not None and r[i] not in known for r in rows)
                if n * 200 <= len(rows):
                    found.add(("reference", name, column, f"{parent}.{key}", len(rows), n))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_finds_what_a_plain_search_finds(spark, scale):
    tables = {}
    for name in TABLES:
        df = spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")
        tables[name] = (df.columns, [t for _, t in df.dtypes], list({tuple(r) for r in df.collect()}))
    found = [tuple(r) for r in quality.constraint_discovery(spark, data_dir(scale)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_search(tables)


def test_nulls_are_equal_and_near_misses_count(spark):
    rows = [(i, None if i < 2 else i, i % 2, "d") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c int, ingest_date string")
    # two rows share the null in b, which is just within the limit for 400 rows
    assert discovery.discover_keys(df, 400) == {("a",): 0, ("b",): 2}
    fewer = df.where("a < 399")
    assert discovery.discover_keys(fewer, 399) == {("a",): 0, ("b", "c"): 0}


def test_empty_tables_have_no_keys(spark):
    df = spark.createDataFrame([], "a int, ingest_date string")
    assert discovery.discover_keys(df, 0) == {}
    assert discovery.discover_references({"x": df, "y": df}, {"x": 0, "y": 0}, {}) == []


def test_sets_with_a_column_in_common_share_one_shuffle(spark):
    df = spark.range(3000).select(F.lit("d").alias("ingest_date"), (F.col("id") % 1500).alias("a"), (F.col("id") % 7).alias("b"),
                                  (F.col("id") % 1000).alias("c"), F.col("id").cast("string").alias("x"))
    sets = [("a", "b"), ("a", "c"), ("a", "b", "c"), ("b", "c")]
    seen = {s: Counter(tuple(r[c] for c in s) for r in df.collect()) for s in sets}
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = discovery.key_exceptions(df, sets, 3000, ["a", "c", "b"])
    assert found == {s: sum(n for n in seen[s].values() if n > 1) for s in sets}
    # the copy that the sets shared is gone
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held
