"""Edge cases of the typing, masking and filtering rules on small hand-built
rows. Names, numbers and contract texts below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal


from pyspark.sql import functions as F

from rentlake.functions import (carries_taxpayer_number, epoch_ms_to_date, parse_day_first,
                                pseudonymize, to_money)
from rentlake.operators import cleaning, masking, reports
from rentlake.operators.history import deduplicate, merge_history, new_rows


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_epoch_ms_to_date_floors_and_rejects_junk(spark):
    df = one_col(spark, ["-86400000", "1609459200000", "-1", "0", "", " 1", "12a", None,
                         "1646103600000\n", "99999999999999999999999"])
    got = [r[0] for r in df.select(epoch_ms_to_date("x")).collect()]
    assert got == [dt.date(1969, 12, 31), dt.date(2021, 1, 1), dt.date(1969, 12, 31),
                   dt.date(1970, 1, 1), None, None, None, None, None, None]


def test_epoch_ms_to_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_col(spark, ["1609459200000"]).select(epoch_ms_to_date("x")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2021, 1, 1)


def test_money_accepts_point_decimals_only(spark):
    df = one_col(spark, ["80.04", "80", "80.5", "1234,50", " 80", "", "80.123", "-5", None,
                         "123456789012"])
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("80.04"), Decimal("80.00"), Decimal("80.50"), None, None, None,
                   None, None, None, None]


def test_day_first_dates(spark):
    df = one_col(spark, ["09/03/2022", "31/02/2021", "7/3/2021", "2022-03-09", "", None,
                         "09/03/2022 ", "29/02/2024", "29/02/2023", "01/01/0000"])
    got = [r[0] for r in df.select(parse_day_first("x")).collect()]
    assert got == [dt.date(2022, 3, 9), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None, None]


def test_pseudonymize_is_md5_of_stored_text(spark):
    df = one_col(spark, ["01234567890", None, "123.456.789"])
    got = [r[0] for r in df.select(pseudonymize("x")).collect()]
    assert got[0] == hashlib.md5(b"01234567890").hexdigest()
    assert got[1] is None
    assert got[2] != got[0]


def test_taxpayer_number_pattern(spark):
    texts = ["CPF 12345678901, ok", "CPF 123.456.789-01", "id 123456789012", "tel 1234567890",
             "x12345678901", None, "12345678901"]
    got = [r[0] for r in one_col(spark, texts).select(carries_taxpayer_number("x")).collect()]
    assert got == [True, True, False, False, True, False, True]


def test_bronze_customers_mask_nulls_too(spark):
    raw = spark.createDataFrame(
        [(1, None, "111", "0", None, "0", "0", None, "Ativo", "20220103")],
        "IDCLIENTE bigint, CPF string, CNH string, VALIDADECNH string, NOME string, "
        "DATACADASTRO string, DATANASCIMENTO string, TELEFONE string, STATUS string, "
        "ingest_date string")
    row = masking.mask_customers(raw).first()
    assert row.CPF is None and row.NOME == "ANONIMIZADO" and row.TELEFONE == "0"
    assert len(row.CNH) == 32


def test_vehicle_status_needs_precomposed_accent(spark):
    # precomposed, lower precomposed, unaccented, padded, decomposed accent, null, other
    spellings = ["Dispon\u00edvel", "dispon\u00edvel", "Disponivel", "Dispon\u00edvel ",
                 "Disponi\u0301vel", None, "Locado"]
    rows = [(i, "0", 2020, "m", "ABC1D23", s, "10.00", "20220103")
            for i, s in enumerate(spellings)]
    raw = spark.createDataFrame(rows, "IDVEICULO bigint, DATAAQUISICAO string, ANO int, "
                                "MODELO string, PLACA string, STATUS string, DIARIA string, "
                                "ingest_date string")
    kept = sorted(r.IDVEICULO for r in cleaning.clean_vehicles(raw).collect())
    assert kept == [0, 1]


def test_customer_status_is_not_trimmed(spark):
    rows = [(i, "1", "2", "0", "n", "0", "0", None, s, "20220103")
            for i, s in enumerate(["Ativo", " Ativo", "ATIVO", "ativo", "Inativo", None])]
    raw = spark.createDataFrame(rows, "IDCLIENTE bigint, CPF string, CNH string, "
                                "VALIDADECNH string, NOME string, DATACADASTRO string, "
                                "DATANASCIMENTO string, TELEFONE string, STATUS string, "
                                "ingest_date string")
    kept = sorted(r.IDCLIENTE for r in cleaning.clean_customers(raw).collect())
    assert kept == [0, 2, 3]


def _rentals(spark, rows):
    return spark.createDataFrame(rows, "IDLOCACAO bigint, IDCLIENTE bigint, "
                                 "IDDESPACHANTE bigint, IDVEICULO bigint, DATALOCACAO date, "
                                 "DATAENTREGA date, TOTAL decimal(10,2)")


def test_null_totals_count_and_sum_rules(spark):
    d = dt.date(2022, 1, 5)
    loc = _rentals(spark, [(1, 1, 1, 1, d, None, None)])
    vei = spark.createDataFrame([(1, "M")], "IDVEICULO bigint, MODELO string")
    des = spark.createDataFrame([(1,)], "IDDESPACHANTE bigint")
    assert reports.rentals_by_model(loc, vei).first().TOTAL == 1
    assert reports.rentals_by_agent(loc, vei, des).first().TOTAL == 0
    assert reports.monthly_revenue(loc).first().TOTAL is None


def test_agent_report_own_agent_versus_as_written(spark):
    d = dt.date(2022, 1, 5)
    loc = _rentals(spark, [(1, 1, 1, 1, d, None, Decimal("1")), (2, 1, 2, 1, d, None, Decimal("1")),
                           (3, 1, 2, 1, d, None, Decimal("1"))])
    vei = spark.createDataFrame([(1, "M")], "IDVEICULO bigint, MODELO string")
    des = spark.createDataFrame([(1,), (2,)], "IDDESPACHANTE bigint")
    own = {r.ID: r.TOTAL for r in reports.rentals_by_agent(loc, vei, des).collect()}
    written = {r.ID: r.TOTAL for r in reports.rentals_by_agent_as_written(loc, vei, des).collect()}
    assert own == {1: 1, 2: 2}
    assert written == {1: 3, 2: 3}


def test_rentals_of_never_active_customer_count_in_revenue_only(spark):
    d = dt.date(2022, 1, 5)
    loc = _rentals(spark, [(1, 7, 1, 1, d, None, Decimal("10"))])
    cli = spark.createDataFrame([], "IDCLIENTE bigint")
    assert reports.rentals_by_customer(loc, cli).count() == 0
    assert reports.monthly_revenue(loc).first().TOTAL == 10.0


def test_risk_term_is_case_sensitive_substring_and_ids_sort_as_text(spark):
    rows = [("1", "a", "Tipo: risco"), ("2", "a", "asterisco"), ("3", "a", "sem risco"),
            ("9", "a", "RISCO"), ("10", "a", None), ("11", "b", "risco")]
    con = spark.createDataFrame(rows, "IDCONTRATO string, IDCLIENTE string, CONTRATO string")
    ids = [r.ID for r in reports.risk_contracts(con).collect()]
    assert ids == ["3", "2", "11", "1"]


def test_history_merge_is_idempotent_order_free_and_by_name(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([(2, None), (3, "z")], "k bigint, v string")
    ab = sorted(merge_history(a, b).collect())
    ba = sorted(merge_history(b, a).collect())
    assert ab == ba and len(ab) == 3
    reordered = b.select("v", "k")
    assert sorted(merge_history(a, reordered).collect()) == ab
    assert new_rows(a, merge_history(a, b)).count() == 0
    assert deduplicate(a.unionByName(a)).count() == 2


def test_messages_must_be_exactly_one_json_object(spark):
    from rentlake.streaming.decode import decode_contracts
    from rentlake.streaming.messages import quarantine

    # made-up messages; the fields are complete, so only the form decides
    good = '{"idcliente": "1", "idcontrato": "2", "datacadastro": "01/02/2022", "contrato": "x } ] {"}'
    bad = [good + good, good + " junk}", good + " tail", good.replace('"', "'"), good + "]," + good, good + "}," + good,
           f"[{good}]", good + "," + good, good[:-1], "null", "3", "", " "]
    texts = [good, f" \n{good}\t", *bad]
    df = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset bigint, value binary")
    decoded = {r.offset for r in decode_contracts(df).collect() if r.IDCONTRATO == "2"}
    refused = {r.offset for r in quarantine(df).collect() if r.reason == "not_json"}
    assert decoded == {0, 1} and refused == set(range(2, len(texts)))


def test_two_branches_on_an_agents_first_day_count_each_rental_once(spark):
    import datetime as dt

    from rentlake.operators.analytics import revenue_by_branch_at_rental

    day = dt.date
    periods = [(1, "A", day(2022, 1, 3), day(2022, 1, 3)), (1, "B", day(2022, 1, 3), day(2022, 2, 1)), (1, "C", day(2022, 2, 1), None)]
    rentals = [(1, day(2021, 12, 1), 10), (1, day(2022, 1, 3), 20), (1, day(2022, 2, 1), 40)]
    out = revenue_by_branch_at_rental(
        spark.createDataFrame(rentals, "IDDESPACHANTE bigint, DATALOCACAO date, TOTAL int").withColumn("TOTAL", F.col("TOTAL").cast("decimal(10,2)")),
        spark.createDataFrame(periods, "IDDESPACHANTE bigint, FILIAL string, valid_from date, valid_to date"))
    assert sorted((r.FILIAL, r.ANO, r.MES, r.rentals) for r in out.collect()) == [("B", 2021, 12, 1), ("B", 2022, 1, 1), ("C", 2022, 2, 1)]
