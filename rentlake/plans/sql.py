"""SQL fragments (DuckDB dialect) that state the typing rules in plain SQL.

They build the expected-result SQL kept beside each job, which the test suite runs
in DuckDB over the same tables and compares with the Spark result.
"""

from __future__ import annotations


def epoch_date(col: str) -> str:
    """Epoch-millisecond text to a UTC date; non-numeric text gives NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN DATE '1970-01-01' + "
            f"CAST(floor(TRY_CAST({col} AS BIGINT) / 86400000) AS INTEGER) END)")


def money(col: str) -> str:
    """Money text to decimal(10,2); anything but digits[.d[d]] gives NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({col} AS DECIMAL(10,2)) END)")


def day_first(col: str) -> str:
    """dd/MM/yyyy text to a date; anything else gives NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"AND substr({col}, 7, 4) <> '0000' THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END)")


def ingest_day(col: str = "ingest_date") -> str:
    return f"CAST(strptime({col}, '%Y%m%d') AS DATE)"


def latest(table: str, key: str) -> str:
    """Rows of ``table`` on their key's greatest ingest_date."""
    return (f"(SELECT * FROM (SELECT *, max(ingest_date) OVER (PARTITION BY {key}) AS _mx "
            f"FROM {table}) WHERE ingest_date = _mx)")


RENTAL_KEY = "IDLOCACAO, IDCLIENTE, IDDESPACHANTE"

SILVER_RENTAL_COLUMNS = (
    f"IDLOCACAO, IDCLIENTE, IDDESPACHANTE, IDVEICULO, {epoch_date('DATALOCACAO')} AS DATALOCACAO, "
    f"{epoch_date('DATAENTREGA')} AS DATAENTREGA, {money('TOTAL')} AS TOTAL")

# current_rentals as a subquery.
CURRENT_RENTALS = (f"(SELECT DISTINCT {SILVER_RENTAL_COLUMNS}, {ingest_day()} AS updated "
                   f"FROM {latest('locacao', RENTAL_KEY)})")
# current_vehicles as a subquery.
CURRENT_VEHICLES = (
    f"(SELECT DISTINCT IDVEICULO, DATAAQUISICAO, ANO, upper(MODELO) AS MODELO, PLACA, "
    f"upper(STATUS) AS STATUS, {money('DIARIA')} AS DIARIA, {ingest_day()} AS updated "
    f"FROM {latest('veiculos', 'IDVEICULO')})")
# current_agents as a subquery.
CURRENT_AGENTS = (
    f"(SELECT DISTINCT IDDESPACHANTE, upper(STATUS) AS STATUS, upper(FILIAL) AS FILIAL, "
    f"{ingest_day()} AS updated FROM {latest('despachantes', 'IDDESPACHANTE')})")
# current_customers as a subquery.
CURRENT_CUSTOMERS = (
    f"(SELECT DISTINCT IDCLIENTE, md5(CPF) AS CPF, md5(CNH) AS CNH, VALIDADECNH, "
    f"{epoch_date('DATACADASTRO')} AS DATACADASTRO, {epoch_date('DATANASCIMENTO')} AS DATANASCIMENTO, "
    f"upper(STATUS) AS STATUS, {ingest_day()} AS updated FROM {latest('clientes', 'IDCLIENTE')})")
# current_contracts as a subquery.
CURRENT_CONTRACTS = (
    f"(SELECT DISTINCT _id['$oid'] AS oid, idcontrato AS IDCONTRATO, idcliente AS IDCLIENTE, "
    f"{day_first('datacadastro')} AS DATACADASTRO, contrato AS CONTRATO, {ingest_day()} AS updated "
    f"FROM {latest('contratos', '_id')})")

def _until(day: str | None, glue: str = "WHERE") -> str:
    return f" {glue} ingest_date <= '{day}'" if day else ""


def silver_rentals(until: str | None = None) -> str:
    """silver rentals built from the ingest days up to ``until`` (all when None)."""
    return f"(SELECT DISTINCT {SILVER_RENTAL_COLUMNS} FROM locacao{_until(until)})"


def silver_vehicles(until: str | None = None) -> str:
    return (f"(SELECT DISTINCT IDVEICULO, DATAAQUISICAO, ANO, upper(MODELO) AS MODELO, PLACA, "
            f"upper(STATUS) AS STATUS, {money('DIARIA')} AS DIARIA FROM veiculos "
            f"WHERE upper(STATUS) = 'DISPONÍVEL'{_until(until, 'AND')})")


def silver_agents(until: str | None = None) -> str:
    return ("(SELECT DISTINCT IDDESPACHANTE, 'ANONIMIZADO' AS NOME, upper(STATUS) AS STATUS, "
            "upper(FILIAL) AS FILIAL FROM despachantes "
            f"WHERE upper(STATUS) = 'ATIVO'{_until(until, 'AND')})")


def silver_customers(until: str | None = None) -> str:
    return (f"(SELECT DISTINCT IDCLIENTE, md5(CPF) AS CPF, md5(CNH) AS CNH, VALIDADECNH, "
            f"'ANONIMIZADO' AS NOME, {epoch_date('DATACADASTRO')} AS DATACADASTRO, "
            f"{epoch_date('DATANASCIMENTO')} AS DATANASCIMENTO, '0' AS TELEFONE, "
            f"upper(STATUS) AS STATUS FROM clientes WHERE upper(STATUS) = 'ATIVO'{_until(until, 'AND')})")


def silver_contracts(until: str | None = None) -> str:
    return (f"(SELECT DISTINCT idcontrato AS IDCONTRATO, idcliente AS IDCLIENTE, "
            f"{day_first('datacadastro')} AS DATACADASTRO, contrato AS CONTRATO "
            f"FROM contratos{_until(until)})")


SILVER_RENTALS = silver_rentals()
SILVER_VEHICLES = silver_vehicles()
SILVER_AGENTS = silver_agents()
SILVER_CUSTOMERS = silver_customers()
SILVER_CONTRACTS = silver_contracts()

# Silver table builders keyed by raw table name.
SILVER = {"clientes": silver_customers, "despachantes": silver_agents,
          "veiculos": silver_vehicles, "locacao": silver_rentals, "contratos": silver_contracts}


def counts(rows: list[tuple[str, str]], names: tuple[str, ...] = ("table",)) -> str:
    """A UNION ALL of labelled row counts: each item is (labels, subquery)."""
    parts = []
    for labels, sub in rows:
        cols = ", ".join(f"'{v}' AS \"{n}\"" for v, n in zip(labels, names))
        parts.append(f"SELECT {cols}, count(*) AS \"rows\" FROM {sub} AS _t")
    return " UNION ALL ".join(parts)


# Contract messages decoded: bytes that are valid UTF-8 holding one JSON
# object give their four fields (case-sensitive keys); anything else gives
# four NULLs.
_MESSAGE_TEXT = "try(decode(value))"
_MESSAGE_JSON = (f"CASE WHEN json_valid({_MESSAGE_TEXT}) AND json_type(CAST({_MESSAGE_TEXT} AS JSON)) = 'OBJECT' "
                 f"THEN CAST({_MESSAGE_TEXT} AS JSON) END")
MESSAGE_FIELDS_TEXT = (
    "(SELECT partition, \"offset\", \"timestamp\", value, "
    "json_extract_string(j, '$.idcliente') AS idcliente, "
    "json_extract_string(j, '$.idcontrato') AS idcontrato, "
    "json_extract_string(j, '$.datacadastro') AS datacadastro, "
    "json_extract_string(j, '$.contrato') AS contrato "
    f"FROM (SELECT *, {_MESSAGE_JSON} AS j FROM contratos_stream))")
DECODED_MESSAGES = (
    "(SELECT partition, \"offset\", \"timestamp\", idcliente AS IDCLIENTE, idcontrato AS IDCONTRATO, "
    f"{day_first('datacadastro')} AS DATACADASTRO, contrato AS CONTRATO FROM {MESSAGE_FIELDS_TEXT})")
UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
