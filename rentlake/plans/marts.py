"""Tables that analysts read instead of the lake's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.money import to_money
from rentlake.operators.mart import add_attributes
from rentlake.operators.masking import mask_contract_texts
from rentlake.plans import sql
from rentlake.plans.current import current_rentals
from rentlake.plans.gold import silver_from_raw
from rentlake.plans.lake import Lake
from rentlake.sinks import text_index
from rentlake.sinks.files import write_table
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.streaming.jobs import decode_contracts


def _label(name: str) -> F.Column:
    return F.trim(F.upper(name))


def rental_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rental with its customer's status, its agent's branch and its
    vehicle's model and rate as they were on the rental day, stored in gold."""
    raw, lake = RawTables(spark, source_dir), Lake(scratch_dir(spark, "mart"))
    wide = current_rentals(spark, source_dir).drop("updated")
    wide = add_attributes(wide, raw.clientes(), "IDCLIENTE", {"customer_status": _label("STATUS")})
    wide = add_attributes(wide, raw.despachantes(), "IDDESPACHANTE", {"branch": _label("FILIAL")})
    wide = add_attributes(wide, raw.veiculos(), "IDVEICULO", {"model": _label("MODELO"), "daily_rate": to_money("DIARIA")})
    write_table(wide, lake.path("gold", "rental_mart"))
    return lake.gold(spark, "rental_mart")


def masked_contract_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All contract texts, exported and streamed, without names and taxpayer
    numbers."""
    columns = ("source", "IDCONTRATO", "IDCLIENTE", "DATACADASTRO", "CONTRATO")
    documents = silver_from_raw(RawTables(spark, source_dir), "contratos").withColumn("source", F.lit("documents"))
    messages = decode_contracts(spark, source_dir).withColumn("source", F.lit("messages"))
    return mask_contract_texts(documents.select(*columns).unionByName(messages.select(*columns)))


def _as_of(table: str, key: str, attributes: dict[str, str]) -> str:
    """Attributes of each rental's ``key`` on the rental day, one row per rental day and key."""
    values = ", ".join(f"max({v}) AS {n}" for n, v in attributes.items())
    names = ", ".join(f"arg_min({{'v': {n}}}, place).v AS {n}" for n in attributes)
    return f"""(SELECT r.{key}, r.DATALOCACAO, {names} FROM (
    SELECT r.{key}, r.DATALOCACAO, a.*, CASE WHEN a.day <= r.DATALOCACAO THEN -date_diff('day', DATE '1900-01-01', a.day)
             ELSE date_diff('day', DATE '1900-01-01', a.day) END AS place
    FROM (SELECT DISTINCT {key}, DATALOCACAO FROM {sql.CURRENT_RENTALS}) r
    JOIN (SELECT {key} AS k, {sql.ingest_day()} AS day, {values} FROM {table} GROUP BY ALL) a ON a.k = r.{key}) r
  GROUP BY ALL)"""


RENTAL_MART_SQL = f"""
SELECT r.* EXCLUDE (updated), customer_status, branch, model, daily_rate
FROM {sql.CURRENT_RENTALS} r
LEFT JOIN {_as_of("clientes", "IDCLIENTE", {"customer_status": "trim(upper(STATUS), ' ')"})} c
  ON c.IDCLIENTE = r.IDCLIENTE AND c.DATALOCACAO IS NOT DISTINCT FROM r.DATALOCACAO
LEFT JOIN {_as_of("despachantes", "IDDESPACHANTE", {"branch": "trim(upper(FILIAL), ' ')"})} d
  ON d.IDDESPACHANTE = r.IDDESPACHANTE AND d.DATALOCACAO IS NOT DISTINCT FROM r.DATALOCACAO
LEFT JOIN {_as_of("veiculos", "IDVEICULO", {"model": "trim(upper(MODELO), ' ')", "daily_rate": sql.money("DIARIA")})} v
  ON v.IDVEICULO = r.IDVEICULO AND v.DATALOCACAO IS NOT DISTINCT FROM r.DATALOCACAO"""


SEARCH_TERMS = ("risco", "prorrogação de 14 dias", "Tipo de Contrato: RISCO")


def store_contract_texts(texts: DataFrame, path: str) -> None:
    """Add contract texts to a searchable store. One customer's lie together, so
    that names and addresses occur in few files."""
    texts.repartitionByRange("IDCLIENTE").write.mode("append").parquet(path)


def contract_text_search(spark: SparkSession, source_dir: str, terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """Contracts and contract messages that contain each term, and how often.
    Messages arrive after the documents were indexed, and are found as well."""
    raw, path = RawTables(spark, source_dir), scratch_dir(spark, "contract-texts")
    columns = ("IDCONTRATO", "IDCLIENTE", "CONTRATO")
    store_contract_texts(silver_from_raw(raw, "contratos").select(F.lit("documents").alias("source"), *columns), path)
    text_index.index_texts(spark, path, "CONTRATO")
    store_contract_texts(decode_contracts(spark, source_dir).select(F.lit("messages").alias("source"), *columns), path)
    out = None
    for term in terms:
        rows = text_index.search_texts(spark, path, "CONTRATO", term).select(
            F.lit(term).alias("term"), "source", "IDCONTRATO", "IDCLIENTE", "occurrences")
        out = rows if out is None else out.unionByName(rows)
    return out


CONTRACT_TEXT_SEARCH_SQL = f"""
SELECT term, source, IDCONTRATO, IDCLIENTE,
       CAST((length(CONTRATO) - length(replace(CONTRATO, term, ''))) / length(term) AS BIGINT) AS occurrences
FROM (SELECT 'documents' AS source, IDCONTRATO, IDCLIENTE, CONTRATO FROM {sql.silver_contracts()}
      UNION ALL SELECT 'messages', IDCONTRATO, IDCLIENTE, CONTRATO FROM {sql.DECODED_MESSAGES}),
     (SELECT unnest({list(SEARCH_TERMS)}) AS term)
WHERE contains(CONTRATO, term)"""
