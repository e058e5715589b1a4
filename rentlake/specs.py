"""Declared schemas, keys and business constants of the rental lake.

Table and column names are the source systems' (Portuguese); they are the
data contract and stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Constant written over personal names in bronze.
REDACTED_NAME = "ANONIMIZADO"
# Constant written over phone numbers in bronze (kept as text).
REDACTED_PHONE = "0"
# Upper-cased status that silver keeps for customers and agents.
ACTIVE_STATUS = "ATIVO"
# Upper-cased status that silver keeps for vehicles; the I is the precomposed
# letter U+00CD, so unaccented or decomposed spellings do not match.
AVAILABLE_STATUS = "DISPONÍVEL"
# Case-sensitive substring that marks a risk contract.
RISK_TERM = "risco"
# Day of the initial full load of the relational extracts.
INITIAL_LOAD_DAY = "20220103"
# Last business day covered by the data; open rentals run through it.
BUSINESS_END_DATE = "2022-06-30"

# Gold table names, keyed by the report that produces them.
GOLD_TABLES = {
    "rentals_by_model": "locacaoVeiculos",
    "rentals_by_agent": "locacaoDespachantes",
    "monthly_revenue": "faturamento",
    "rentals_by_customer": "locacaoClientes",
    "risk_contracts": "contratosRisco",
}

# Silver table holding streamed contracts.
STREAM_SILVER_TABLE = "contratosStream"

INGEST_DATE = "ingest_date"

# Compression of the lake's own Parquet files.
CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A raw relational or document table: its schema and source key."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    # Columns declared NOT NULL at the source.
    not_null: tuple[str, ...] = ()
    # Declared maximum text length per column.
    max_length: dict[str, int] = field(default_factory=dict)
    status_column: str | None = None
    kept_status: str | None = None


def _s(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

CLIENTES = TableSpec(
    name="clientes",
    schema=_s(("IDCLIENTE", L), ("CPF", S), ("CNH", S), ("VALIDADECNH", S), ("NOME", S),
              ("DATACADASTRO", S), ("DATANASCIMENTO", S), ("TELEFONE", S), ("STATUS", S),
              (INGEST_DATE, S)),
    key=("IDCLIENTE",),
    not_null=("IDCLIENTE", "CPF", "CNH", "VALIDADECNH", "NOME", "DATACADASTRO",
              "DATANASCIMENTO", "STATUS"),
    max_length={"CPF": 11, "CNH": 11, "NOME": 150, "TELEFONE": 11, "STATUS": 7},
    status_column="STATUS",
    kept_status=ACTIVE_STATUS,
)

DESPACHANTES = TableSpec(
    name="despachantes",
    schema=_s(("IDDESPACHANTE", L), ("NOME", S), ("STATUS", S), ("FILIAL", S), (INGEST_DATE, S)),
    key=("IDDESPACHANTE",),
    not_null=("IDDESPACHANTE", "NOME", "STATUS", "FILIAL"),
    max_length={"NOME": 150, "STATUS": 7, "FILIAL": 150},
    status_column="STATUS",
    kept_status=ACTIVE_STATUS,
)

VEICULOS = TableSpec(
    name="veiculos",
    schema=_s(("IDVEICULO", L), ("DATAAQUISICAO", S), ("ANO", I), ("MODELO", S), ("PLACA", S),
              ("STATUS", S), ("DIARIA", S), (INGEST_DATE, S)),
    key=("IDVEICULO",),
    not_null=("IDVEICULO", "DATAAQUISICAO", "ANO", "MODELO", "PLACA", "STATUS", "DIARIA"),
    max_length={"MODELO": 150, "PLACA": 10, "STATUS": 12},
    status_column="STATUS",
    kept_status=AVAILABLE_STATUS,
)

LOCACAO = TableSpec(
    name="locacao",
    schema=_s(("IDLOCACAO", L), ("IDCLIENTE", L), ("IDDESPACHANTE", L), ("IDVEICULO", L),
              ("DATALOCACAO", S), ("DATAENTREGA", S), ("TOTAL", S), (INGEST_DATE, S)),
    key=("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE"),
    not_null=("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO", "DATALOCACAO"),
)

DOCUMENT_ID = T.StructType([T.StructField("$oid", S, True)])

CONTRATOS = TableSpec(
    name="contratos",
    schema=T.StructType([T.StructField("_id", DOCUMENT_ID, True)]
                        + [T.StructField(n, S, True) for n in
                           ("idcliente", "idcontrato", "datacadastro", "contrato", "observacao",
                            INGEST_DATE)]),
    key=("_id",),
)

RELATIONAL = (CLIENTES, DESPACHANTES, VEICULOS, LOCACAO)
BATCH_TABLES = (CLIENTES, DESPACHANTES, VEICULOS, LOCACAO, CONTRATOS)
SPECS = {t.name: t for t in BATCH_TABLES}

# A contract document as exported by the document store (without ingest_date).
DOCUMENT_SCHEMA = T.StructType([f for f in CONTRATOS.schema.fields if f.name != INGEST_DATE])

# The JSON object carried by a contract message: four nullable strings.
MESSAGE_SCHEMA = _s(("idcliente", S), ("idcontrato", S), ("datacadastro", S), ("contrato", S))
MESSAGE_FIELDS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# A message as read from the topic (the Kafka source's columns).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", S, True),
    T.StructField("partition", I, True),
    T.StructField("offset", L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", I, True),
])
