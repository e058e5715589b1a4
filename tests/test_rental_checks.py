"""Rental checks on small rows with expected results written out."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rentlake.operators import rental_checks
from rentlake.operators.analytics import fleet_utilization_month

COLUMNS = "IDLOCACAO bigint, IDCLIENTE bigint, IDDESPACHANTE bigint, IDVEICULO bigint, DATALOCACAO date, DATAENTREGA date, TOTAL decimal(10,2)"


def day(text):
    return dt.date.fromisoformat(text) if text else None


def rentals(spark, rows):
    return spark.createDataFrame([(i, 1, 1, v, day(a), day(b), None) for i, v, a, b in rows], COLUMNS)


def random_rentals():
    rng = random.Random(1)
    for i in range(300):
        start = dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(170))
        end = start + dt.timedelta(rng.randrange(-2, 40)) if rng.random() < 0.95 else None
        yield i, rng.randrange(12), start.isoformat(), end and end.isoformat()


def covered(start, end):
    last = max(day(start), day(end) - dt.timedelta(1)) if end else dt.date(2022, 6, 30)
    return {day(start) + dt.timedelta(k) for k in range((last - day(start)).days + 1)}


def test_clashes_equal_comparing_all_pairs(spark):
    rows = list(random_rentals())
    want = {i: sum(bool(covered(a, b) & covered(c, d)) for j, w, c, d in rows if j != i and w == v) for i, v, a, b in rows}
    got = {r.IDLOCACAO: r.clashes for r in rental_checks.double_booked(rentals(spark, rows)).collect()}
    assert got == {i: n for i, n in want.items() if n}


def test_rented_days_equal_sets_of_days(spark):
    rows = list(random_rentals())
    days = {(v, d) for _, v, a, b in rows for d in covered(a, b)}
    want = {}
    for v, d in days:
        want[v, d.year, d.month] = want.get((v, d.year, d.month), 0) + 1
    got = {(r.IDVEICULO, r.ANO, r.MES): r.rented_days for r in fleet_utilization_month(rentals(spark, rows)).collect()}
    assert got == want


def test_expired_licences(spark):
    ms = {d: str((day(d) - dt.date(1970, 1, 1)).days * 86_400_000 + 10_800_000) for d in ("2022-01-10", "2022-02-01")}
    customers = spark.createDataFrame([(1, ms["2022-01-10"]), (1, "soon"), (1, None), (2, ms["2022-01-10"]), (2, ms["2022-02-01"])],
                                      "IDCLIENTE bigint, VALIDADECNH string")
    df = rentals(spark, [(1, 1, "2022-01-10", None), (2, 1, "2022-01-12", None), (2, 3, "2022-01-12", None), (3, 1, None, None)])
    df = df.unionByName(df.where("IDLOCACAO = 2").withColumn("IDCLIENTE", F.lit(2).cast("bigint")))
    out = rental_checks.expired_licences(df, customers).collect()
    assert [(r.IDLOCACAO, r.IDCLIENTE, r.days_expired) for r in out] == [(2, 1, 2)]


def test_totals_against_rate_and_discount(spark):
    rates = spark.createDataFrame([(1, 100.01, day("2022-01-03"), day("2022-02-01")), (1, 120.0, day("2022-02-01"), None), (2, None, day("2022-01-03"), None)],
                                  "IDVEICULO bigint, DIARIA double, valid_from date, valid_to date").withColumn("DIARIA", F.col("DIARIA").cast("decimal(10,2)"))
    discounts = spark.createDataFrame([(1, 50, "20220103"), (1, 5, "20220104"), (1, 7, "20220104"), (2, None, "20220104")],
                                      "IDLOCACAO bigint, PERCENTUAL int, ingest_date string")
    rows = [(1, 1, "2021-12-01", "2021-12-04", "279.02"),  # 3 * 100.01 less 7 % = 279.0279
            (2, 1, "2022-02-01", "2022-02-01", "100.00"), (3, 2, "2022-02-01", "2022-02-03", "1.00"), (4, 9, "2022-02-01", "2022-02-03", "1.00")]
    df = spark.createDataFrame([(i, 1, 1, v, day(a), day(b), t) for i, v, a, b, t in rows], COLUMNS.replace("TOTAL decimal(10,2)", "TOTAL string"))
    out = rental_checks.rate_differences(df.withColumn("TOTAL", F.col("TOTAL").cast("decimal(10,2)")), rates, discounts).collect()
    assert [(r.IDLOCACAO, r.days, r.discount, str(r.expected), str(r.difference)) for r in out] == [(2, 1, 0, "120.00", "-20.00")]


def test_stated_type_against_the_search(spark):
    # made-up contract texts
    texts = ["Tipo de Contrato: RISCO", "Tipo de Contrato:  risco", "Tipo de Contrato: normal (sem risco)", "Tipo de Contrato: \nTipo de Contrato: risco",
             "nada", "asterisco", None]
    df = spark.createDataFrame([("d", str(i), None, t) for i, t in enumerate(texts)], "source string, IDCONTRATO string, IDCLIENTE string, CONTRATO string")
    out = {r.IDCONTRATO: (r.declared_type, r.reported) for r in rental_checks.risk_mismatches(df, "risco").collect()}
    assert out == {"0": ("risco", False), "2": ("normal", True), "3": (None, True), "5": (None, True)}
