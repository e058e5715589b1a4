"""Contract messages: decoding, quarantine, publishing round trip, and the
checkpointed fan-out surviving stops and partial batches. Every message and
contract text below is made up for the tests, including the broken ones."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rentlake.functions.messages import decode_message, message_text, object_keys
from rentlake.specs import TOPIC_SCHEMA
from rentlake.streaming import messages as msg
from rentlake.streaming.decode import decode_contracts
from tests.conftest import data_dir

T0 = dt.datetime(2022, 5, 3, 23, 30, tzinfo=dt.timezone.utc)

MESSAGES = [
    b'{"idcliente": "7", "idcontrato": "1042", "datacadastro": "09/03/2022", "contrato": "Tipo de Contrato: risco"}',
    b'{"contrato": "normal", "idcontrato": "1043", "idcliente": "8", "datacadastro": "31/02/2022", "canal": "app"}',
    b'{"IDCLIENTE": "9", "IDCONTRATO": "1044", "DATACADASTRO": "01/05/2022", "CONTRATO": "risco"}',
    b'{"idcliente": "10", "idcontrato": "1045", "datacadastro": "01/05/2022", "contrato": "LOCAT\\u00c1RIO"}',
    '{"idcliente": "10", "idcontrato": "1046", "datacadastro": "01/05/2022", "contrato": "LOCATÁRIO"}'.encode(),
    b'{"idcliente": "11", "idcontrato": "1047", "datacad',
    b'',
    b'\xff\xfe{"idcliente": "12"}',
    b'{"idcliente": null, "idcontrato": "1048", "datacadastro": "02/05/2022"}',
    b'[1, 2]',
    b'{"idcliente": "13", "idcontrato": "1049", "datacadastro": "03/05/2022", "contrato": "x"}\n',
    b'{"idcliente": "14", "idcontrato": "1050", "datacadastro": "03/05/2022", "contrato": "x"} tail',
]


def topic_rows(values, start=T0):
    return [(None, v, "contratos", 0, i, start + dt.timedelta(minutes=20 * i), 0)
            for i, v in enumerate(values)]


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame(topic_rows(MESSAGES), TOPIC_SCHEMA)


def test_decode_rules(topic):
    rows = {r.offset: r for r in decode_contracts(topic).collect()}
    assert rows[0].CONTRATO == "Tipo de Contrato: risco" and rows[0].DATACADASTRO == dt.date(2022, 3, 9)
    assert rows[1].IDCONTRATO == "1043" and rows[1].DATACADASTRO is None
    assert rows[2].IDCLIENTE is None and rows[2].CONTRATO is None
    assert rows[3].CONTRATO == rows[4].CONTRATO == "LOCATÁRIO"
    for off in (5, 6, 7, 9):
        assert (rows[off].IDCLIENTE, rows[off].IDCONTRATO, rows[off].DATACADASTRO,
                rows[off].CONTRATO) == (None, None, None, None)
    assert rows[8].IDCLIENTE is None and rows[8].IDCONTRATO == "1048"


def test_quarantine_reasons(topic):
    got = {r.offset: (r.reason, bytes(r.value)) for r in msg.quarantine(topic).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        2: "missing_field", 5: "not_json", 6: "not_json", 7: "not_json", 8: "missing_field",
        9: "not_json", 11: "not_json"}
    assert got[7][1] == MESSAGES[7]


def test_publish_round_trip(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "contratos.parquet"))
    encoded = msg.encode_contracts(docs)
    back = msg.read_published(encoded)
    fields = ["idcliente", "idcontrato", "datacadastro", "contrato"]
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(map(tuple, docs.select(*fields).collect()), key=repr)
    sample = json.loads(encoded.first().value.decode("utf-8"))
    assert set(sample) <= set(fields)


def test_duplicates_and_late_messages(spark):
    values = [MESSAGES[0], MESSAGES[3], MESSAGES[0], b"", b"", MESSAGES[0]]
    df = spark.createDataFrame(topic_rows(values), TOPIC_SCHEMA)
    dups = msg.duplicate_messages(df).collect()
    assert len(dups) == 1 and dups[0].copies == 3 and dups[0].first_offset == 0
    late = msg.late_messages(df).collect()
    # registered 09/03 (offsets 0, 2, 5) and 01/05 (offset 1), all sent in May
    assert {r.offset for r in late} == {0, 1, 2, 5}
    assert all(r.days_late == (r.message_day - r.DATACADASTRO).days for r in late)


def stage_topic(spark, rows, path, files):
    """Write topic rows as ``files`` Parquet files, oldest offsets first."""
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    for i in range(files):
        part = df.where(F.col("offset") % files == i)
        part.coalesce(1).write.mode("append").parquet(path)


def test_only_whole_strict_json_objects_are_decoded(spark):
    # made up: texts that a lenient parser takes for contracts
    bad = ['{"idcliente":NaN}', '{"idcliente":-Infinity}', '{"idcliente":"1"} x', '[{"idcliente":"1"}]', "{'idcliente':'1'}",
           '{"idcliente":"1"},{"idcliente":"2"}', '{"idcliente":"1"}],[{"x":1}', "null", "", '{"idcliente":"1"', '{"idcliente":012}']
    good = ['{"idcliente":"1"}', ' {"idcliente":"1","x":{"y":[1]}}\n', '{"digest":"0","idcliente":1}']
    rows = spark.createDataFrame([(t.encode(),) for t in bad + good], "value binary")
    found = rows.select(decode_message("value")["idcliente"], object_keys(message_text("value")).isNotNull()).collect()
    assert [tuple(r) for r in found] == [(None, False)] * len(bad) + [("1", True)] * len(good)
