"""Queries without exact expected-result SQL: approximate aggregates against exact
values, identity clusters against a brute-force union-find, and the revenue
forecast's shape and fit."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from rentlake.operators.analytics import monthly_revenue_forecast
from rentlake.operators import clusters
from rentlake.operators.clusters import identity_clusters
from rentlake.plans import analytics
from rentlake.sources.tables import RawTables
from tests.conftest import data_dir


def test_active_customer_estimate_ignores_repeats(spark):
    rows = [(i % 50, "2022-01-05") for i in range(500)]
    once = spark.createDataFrame([(i, "2022-01-05") for i in range(50)], "IDCLIENTE bigint, d string")
    many = spark.createDataFrame(rows, "IDCLIENTE bigint, d string")
    from rentlake.operators.analytics import approx_monthly_active_customers as f
    a = f(once.withColumn("DATALOCACAO", F.to_date("d"))).first().active_customers_est
    b = f(many.withColumn("DATALOCACAO", F.to_date("d"))).first().active_customers_est
    assert a == b


def brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_owner = {}
    for cid, *vals in rows:
        parent.setdefault(cid, cid)
        for col, v in zip("abc", vals):
            if v is None:
                continue
            other = first_owner.setdefault((col, v), cid)
            ra, rb = find(cid), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_identity_clusters_match_union_find(spark):
    # made-up identifiers: a chain 1-2-3-4 through different columns, a pair
    # sharing a phone, a singleton, and NULLs that must not link anything
    rows = [(1, "c1", "h1", None), (2, "c1", "h2", "p9"), (3, "c3", "h2", None),
            (4, "c4", "h4", "p9"), (4, "c4", "h4", "p7"), (5, "c5", "h5", "p5"),
            (6, "c6", "h6", "p5"), (7, "c7", "h7", None), (8, None, None, None),
            (9, None, None, None)]
    df = spark.createDataFrame(rows, "IDCLIENTE bigint, CPF string, CNH string, TELEFONE string")
    got = {r.IDCLIENTE: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == brute_force_clusters(rows)
    assert got[4] == (1, 4) and got[6] == (5, 2) and got[8] == (8, 1)


def test_identity_clusters_settle_chains_in_any_order(spark, monkeypatch):
    # made-up identifiers: 1,000 ids in one chain 1, 1000, 999 ... 2, each
    # linked to the next by a shared licence; the smallest id starts next to
    # the largest, so its label has the whole way to go
    n = 1000
    order = [1, *range(n, 1, -1)]
    rows = [(i, f"cpf{i}", f"cnh{k}", None) for k, pair in enumerate(zip(order, order[1:])) for i in pair]
    df = spark.createDataFrame(rows, "IDCLIENTE bigint, CPF string, CNH string, TELEFONE string")
    rounds = []
    monkeypatch.setattr(clusters, "_hang_small",
                        lambda links, step=clusters._hang_small: rounds.append(1) or step(links))
    got = {r.IDCLIENTE: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {i: (1, n) for i in range(1, n + 1)}
    assert len(rounds) <= 20


def test_identity_clusters_on_the_tables(spark):
    src = data_dir("sf0.001")
    raw = RawTables(spark, src).clientes()
    rows = [tuple(r) for r in raw.select("IDCLIENTE", "CPF", "CNH", "TELEFONE").collect()]
    got = {r.IDCLIENTE: (r.cluster_id, r.cluster_size)
           for r in analytics.customer_identity_clusters(spark, src).collect()}
    assert got == brute_force_clusters(rows)


def test_forecast_extends_a_linear_series(spark):
    rows = [("A", 2022, m, float(100 + 10 * m)) for m in range(1, 7)]
    rows += [("B", 2022, 6, 50.0)]
    df = spark.createDataFrame(rows, "FILIAL string, ANO int, MES int, revenue double")
    out = {(r.FILIAL, r.MES): r for r in monthly_revenue_forecast(df, horizon=2).collect()}
    assert set(out) == {("A", 7), ("A", 8), ("B", 7), ("B", 8)}
    assert math.isclose(out[("A", 7)].forecast_revenue, 170.0)
    assert math.isclose(out[("A", 8)].forecast_revenue, 180.0)
    assert out[("B", 8)].forecast_revenue == 50.0
