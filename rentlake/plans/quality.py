"""Data-quality and monitoring jobs over the raw extracts and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.operators import discovery, quality
from rentlake.plans import sql
from rentlake.plans.gold import silver_from_raw
from rentlake.plans.lake import per_table
from rentlake.sinks.files import session_setting
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.tables import RawTables
from rentlake.specs import (ACTIVE_STATUS, AVAILABLE_STATUS, INITIAL_LOAD_DAY, RELATIONAL,
                            SPECS)


#: Lets Spark delete what a query shuffled as soon as the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared source constraints, per table and rule."""
    raw = RawTables(spark, source_dir)
    tables = {t.name: raw.table(t.name) for t in RELATIONAL}
    return quality.constraint_report(tables, SPECS)


def constraint_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that identify rows of the relational extracts, and columns that
    refer to other tables, with the rows that contradict each.

    The extracts come without declared keys. Each table's distinct rows are
    stored once by column, and every later pass reads only the columns it
    compares. Finds may be due to chance; the counts help to judge them."""
    raw, root = RawTables(spark, source_dir), scratch_dir(spark, "discovery")
    names = [*[t.name for t in RELATIONAL], "descontos"]

    def examine(name: str) -> tuple[DataFrame, int, dict[tuple[str, ...], int]]:
        raw.table(name).distinct().write.parquet(f"{root}/{name}")
        rows = spark.read.parquet(f"{root}/{name}")
        total = rows.count()
        return rows, total, discovery.discover_keys(rows, total)

    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        examined = dict(zip(names, per_table(examine, names)))
    tables, totals, keys = ({name: found[i] for name, found in examined.items()} for i in range(3))
    single = {name: [k[0] for k in found if len(k) == 1] for name, found in keys.items()}
    found = [("key", name, ",".join(k), None, totals[name], n) for name in keys for k, n in keys[name].items()]
    found += [("reference", name, column, f"{parent}.{key}", totals[name], n)
              for name, column, parent, key, n in discovery.discover_references(tables, totals, single)]
    return spark.createDataFrame(found, "kind string, table string, columns string, refers_to string, rows bigint, exceptions bigint")


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys holding more than one silver row (changed source rows)."""
    raw = RawTables(spark, source_dir)
    keys = {"clientes": "IDCLIENTE", "despachantes": "IDDESPACHANTE",
            "veiculos": "IDVEICULO", "locacao": "IDLOCACAO"}
    return quality.duplicate_keys({t: silver_from_raw(raw, t) for t in keys}, keys)


def orphan_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals naming a customer, agent or vehicle absent from every extract."""
    raw = RawTables(spark, source_dir)
    return quality.orphan_rentals(raw.locacao(), raw.clientes(), raw.despachantes(),
                                  raw.veiculos())


def status_values_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored status spellings, their row counts and the silver verdict."""
    raw = RawTables(spark, source_dir)
    return quality.status_values_audit({
        "clientes": (raw.clientes(), ACTIVE_STATUS),
        "despachantes": (raw.despachantes(), ACTIVE_STATUS),
        "veiculos": (raw.veiculos(), AVAILABLE_STATUS),
    })


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between business event and extract, after the initial load."""
    return quality.late_arrivals(RawTables(spark, source_dir).locacao(), INITIAL_LOAD_DAY)


def ingest_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys landed per table and ingest day."""
    raw = RawTables(spark, source_dir)
    return quality.ingest_volume({
        "clientes": (raw.clientes(), F.col("IDCLIENTE")),
        "despachantes": (raw.despachantes(), F.col("IDDESPACHANTE")),
        "veiculos": (raw.veiculos(), F.col("IDVEICULO")),
        "locacao": (raw.locacao(), F.col("IDLOCACAO")),
        "contratos": (raw.contratos(), F.col("_id")["$oid"]),
    })


def contract_bad_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration-date texts that are not dd/MM/yyyy, per source."""
    from rentlake.streaming.decode import decode_message_texts

    raw = RawTables(spark, source_dir)
    return quality.bad_dates({
        "documents": raw.contratos().select("datacadastro"),
        "messages": decode_message_texts(raw.contratos_stream()).select("datacadastro"),
    })


def duplicate_customers_by_cpf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids sharing one pseudonymised taxpayer number."""
    return quality.duplicate_customers_by_cpf(RawTables(spark, source_dir).clientes())


def orphan_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract documents whose customer reference is missing or unknown."""
    raw = RawTables(spark, source_dir)
    return quality.orphan_contracts(raw.contratos(), raw.clientes())


def contract_pii_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents per day that still carry a taxpayer number."""
    return quality.contract_pii_scan(RawTables(spark, source_dir).contratos())


def _not_null(table: str, cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS \"table\", 'not_null:{c}' AS rule, count_if({c} IS NULL) AS violations FROM {table}"
        for c in cols)


def _max_length(table: str, lengths: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}', 'max_length:{c}', count_if(length({c}) > {n}) FROM {table}"
        for c, n in lengths.items())


def _primary_key(table: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    return (f"SELECT '{table}', 'primary_key', coalesce(sum(n), 0) FROM ("
            f"SELECT sum(n) AS n FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) "
            f"GROUP BY {k}, ingest_date HAVING count(*) >= 2)")


def _foreign_key(col: str, parent: str) -> str:
    return (f"SELECT 'locacao', 'foreign_key:{col}', count(*) FROM locacao l "
            f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = l.{col})")


CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    [_not_null(t.name, t.not_null) for t in RELATIONAL]
    + [_max_length(t.name, t.max_length) for t in RELATIONAL if t.max_length]
    + [_primary_key(t.name, t.key) for t in RELATIONAL]
    + [_foreign_key(c, p) for c, p in (("IDCLIENTE", "clientes"), ("IDDESPACHANTE", "despachantes"),
                                       ("IDVEICULO", "veiculos"))])

DUPLICATE_KEYS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", {k} AS key_value, count(*) AS versions FROM {s} GROUP BY {k} HAVING count(*) >= 2"
    for t, k, s in (("clientes", "IDCLIENTE", sql.SILVER_CUSTOMERS),
                    ("despachantes", "IDDESPACHANTE", sql.SILVER_AGENTS),
                    ("veiculos", "IDVEICULO", sql.SILVER_VEHICLES),
                    ("locacao", "IDLOCACAO", sql.SILVER_RENTALS)))

ORPHAN_RENTALS_SQL = " UNION ".join(
    f"SELECT DISTINCT IDLOCACAO, IDCLIENTE, IDDESPACHANTE, IDVEICULO, '{label}' AS missing "
    f"FROM locacao l WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = l.{col})"
    for col, parent, label in (("IDCLIENTE", "clientes", "cliente"),
                               ("IDDESPACHANTE", "despachantes", "despachante"),
                               ("IDVEICULO", "veiculos", "veiculo")))

STATUS_VALUES_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", STATUS AS status, count(*) AS rows, "
    f"coalesce(upper(STATUS) = '{kept}', false) AS kept FROM {t} GROUP BY STATUS"
    for t, kept in (("clientes", ACTIVE_STATUS), ("despachantes", ACTIVE_STATUS),
                    ("veiculos", AVAILABLE_STATUS)))

LATE_ARRIVALS_SQL = f"""
SELECT lag_days, count(*) AS rows FROM (
  SELECT CAST({sql.ingest_day()} - coalesce({sql.epoch_date('DATAENTREGA')}, {sql.epoch_date('DATALOCACAO')}) AS INTEGER) AS lag_days
  FROM locacao WHERE ingest_date > '{INITIAL_LOAD_DAY}')
WHERE lag_days IS NOT NULL GROUP BY ALL"""

INGEST_VOLUME_BY_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", ingest_date, count(*) AS rows, count(DISTINCT {k}) AS keys FROM {t} GROUP BY ingest_date"
    for t, k in (("clientes", "IDCLIENTE"), ("despachantes", "IDDESPACHANTE"),
                 ("veiculos", "IDVEICULO"), ("locacao", "IDLOCACAO"), ("contratos", "_id['$oid']")))

DUPLICATE_CUSTOMERS_BY_CPF_SQL = """
SELECT cpf_digest, count(*) AS customers, list_sort(list(IDCLIENTE)) AS ids FROM (
  SELECT DISTINCT md5(CPF) AS cpf_digest, IDCLIENTE FROM clientes WHERE CPF IS NOT NULL)
GROUP BY cpf_digest HAVING count(*) >= 2"""

ORPHAN_CONTRACTS_SQL = """
WITH p AS (SELECT DISTINCT idcontrato, idcliente, trim(idcliente) AS ref FROM contratos),
r AS (
  SELECT idcontrato, idcliente, CASE
    WHEN ref IS NULL OR ref = '' THEN 'missing'
    WHEN NOT regexp_full_match(ref, '[0-9]+') THEN 'not_a_number'
    WHEN NOT EXISTS (SELECT 1 FROM clientes c WHERE c.IDCLIENTE = TRY_CAST(ref AS BIGINT)) THEN 'unknown_customer'
  END AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL"""

CONTRACT_PII_SCAN_SQL = """
SELECT ingest_date, count(*) AS documents,
       count_if(coalesce(regexp_matches(contrato, '(^|[^0-9])[0-9]{11}([^0-9]|$)|[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}'), false)) AS with_cpf
FROM contratos GROUP BY ALL"""

CONTRACT_BAD_DATES_SQL = f"""
SELECT source, datacadastro, count(*) AS rows FROM (
  SELECT 'documents' AS source, datacadastro FROM contratos
  UNION ALL
  SELECT 'messages', datacadastro FROM {sql.MESSAGE_FIELDS_TEXT})
WHERE datacadastro IS NOT NULL AND {sql.day_first('datacadastro')} IS NULL
GROUP BY ALL"""
