"""Accounting for rows, lineage, masked texts and the rental mart, on small rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from rentlake.operators import audit
from rentlake.operators.mart import add_attributes
from rentlake.operators.masking import mask_contract_texts
from rentlake.plans import sql
from rentlake.plans.audit import TABLES, record_sightings, row_lineage, silver_row_lineage
from rentlake.plans.lake import Lake
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from tests.conftest import data_dir, duck
from tests.test_plans import plan


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_every_raw_row_is_accounted_for(spark):
    raw = spark.createDataFrame([("a", "20220103"), ("a", "20220103"), ("x", "20220103"), ("a", "20220104"), (None, "20220104"),
                                 (None, "20220105"), ("x", "20220106")], "v string, ingest_date string")
    out = audit.reconcile(raw, raw.where("v IS NULL OR v <> 'x'")).orderBy("ingest_date").collect()
    assert [tuple(r) for r in out] == [("20220103", 3, 1, 1, 1), ("20220104", 2, 0, 1, 1), ("20220105", 1, 0, 1, 0), ("20220106", 1, 1, 0, 0)]


def test_profile_of_long_short_and_missing_values(spark):
    long = "x" * 200
    df = spark.createDataFrame([(long, 1), (long, None), (long + "y", None), ("", None)], "text string, number int")
    rows = {r.column_name: tuple(r)[1:] for r in audit.column_profile(df).collect()}
    assert rows == {"text": (4, 0, 3, 2), "number": (4, 3, 1, 1)}
    empty = {r.column_name: tuple(r)[1:] for r in audit.column_profile(df.limit(0)).collect()}
    assert empty == {"text": (0, 0, 0, 0), "number": (0, 0, 0, 0)}


def test_profile_counts_numbers_and_dates_without_making_them_text(spark):
    df = spark.sql("""SELECT * FROM VALUES (9223372036854775807, 0.10BD, date'1969-12-31', 0.000000000000000001BD, true),
        (-1, -0.10BD, date'1970-01-01', 0.000000000000000002BD, true), (-1, 0.10BD, null, null, null), (0, 1BD, date'1970-01-01', 0BD, false)
        AS t(id, price, day, share, open)""").selectExpr("id", "CAST(price AS decimal(10,2)) AS price", "day", "CAST(share AS decimal(18,18)) AS share", "open")
    rows = {r.column_name: tuple(r)[1:] for r in audit.column_profile(df).collect()}
    assert rows == {"id": (4, 0, 3, 2), "price": (4, 0, 3, 2), "day": (4, 1, 2, 2), "share": (4, 1, 3, 1), "open": (4, 1, 2, 2)}
    assert "as string" not in plan(audit.column_profile(df.drop("open")))


def test_lineage_has_the_rows_of_silver(spark):
    con = duck("odd")
    got = silver_row_lineage(spark, data_dir("odd")).groupBy("table").count().collect()
    assert {r.table: r["count"] for r in got} == {t: con.sql(f"SELECT count(*) FROM {sql.SILVER[t]()}").fetchall()[0][0] for t in TABLES}


def test_lineage_does_not_depend_on_the_order_of_days(spark):
    root = scratch_dir(spark, "lineage-test")
    rows = [(1, "A", "ativo", "sul", d) for d in ("20220103", "20220105")] + [(1, "A", "ATIVO", None, "20220104"), (2, "B", "INATIVO", "sul", "20220104")]
    spark.createDataFrame(rows, "IDDESPACHANTE bigint, NOME string, STATUS string, FILIAL string, ingest_date string").write.parquet(f"{root}/despachantes.parquet")
    raw, lake = RawTables(spark, root), Lake(f"{root}/lake")
    for days in (["20220105"], ["20220103"], ["20220104", "20220105"], ["20220103"]):
        record_sightings(raw, lake, "despachantes", days)
    out = {json.loads(r.silver_row)["FILIAL"]: (r.key_value, r.first_seen, r.last_seen) for r in row_lineage(spark, lake, "despachantes").collect()}
    assert out == {"SUL": ("1", day("2022-01-03"), day("2022-01-05")), None: ("1", day("2022-01-04"), day("2022-01-04"))}


def test_names_and_numbers_in_contract_texts(spark):
    # made-up names and taxpayer numbers
    digest = hashlib.md5(b"12345678901").hexdigest()
    texts = {
        "LOCATÁRIO: Ana\nLima, CPF 123.456.789-01, e LOCATÁRIO: Rui, CPF nº": f"LOCATÁRIO: ANONIMIZADO, CPF {digest}, e LOCATÁRIO: ANONIMIZADO, CPF nº",
        "12345678901": digest,
        "12345678901 x12345678901": f"{digest} x{digest}",
        "123456789012 and 1234567890": "123456789012 and 1234567890",
        "0123.456.789-012": f"0{digest}2",
        "LOCATARIO: Ana, CPF; LOCATÁRIO: Rui, cpf": "LOCATARIO: Ana, CPF; LOCATÁRIO: Rui, cpf",
        "": "", None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "CONTRATO string").withColumn("before", F.col("CONTRATO"))
    assert {r.before: r.CONTRATO for r in mask_contract_texts(df).collect()} == texts


def test_attributes_of_the_rental_day(spark):
    rentals = spark.createDataFrame([(i, k, day(d)) for i, k, d in [
        (1, 7, "2022-01-01"), (2, 7, "2022-01-04"), (3, 7, "2022-01-05"), (4, 7, None), (5, 8, "2022-01-04"), (6, None, "2022-01-04"), (6, 7, "2022-02-01")]],
        "id int, k int, DATALOCACAO date")
    extracts = spark.createDataFrame([(7, "a", 1, "20220103"), (7, "b", None, "20220103"), (7, "b", 1, "20220104"), (7, None, None, "20220105"),
                                      (7, "c", 2, "20220106")], "k int, s string, n int, ingest_date string")
    out = add_attributes(rentals, extracts, "k", {"s": F.col("s"), "n": F.col("n")}).orderBy("id", "k").collect()
    assert [(r.id, r.s, r.n) for r in out] == [(1, "b", 1), (2, "b", 1), (3, None, None), (4, "b", 1), (5, None, None), (6, None, None), (6, "c", 2)]
