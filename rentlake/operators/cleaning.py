"""Silver rules: type dates and money, upper-case text, keep valid statuses.

Each ``clean_*`` function takes bronze rows (with ``ingest_date``) and returns
cleaned rows in the silver column order, ``ingest_date`` still attached so
callers can choose between history (drop it, deduplicate) and latest-version
views (order by it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import epoch_ms_to_date, parse_day_first
from rentlake.functions.money import to_money
from rentlake.functions.text import uppercase_names
from rentlake.specs import ACTIVE_STATUS, AVAILABLE_STATUS, INGEST_DATE

SILVER_COLUMNS = {
    "clientes": ("IDCLIENTE", "CPF", "CNH", "VALIDADECNH", "NOME", "DATACADASTRO",
                 "DATANASCIMENTO", "TELEFONE", "STATUS"),
    "despachantes": ("IDDESPACHANTE", "NOME", "STATUS", "FILIAL"),
    "veiculos": ("IDVEICULO", "DATAAQUISICAO", "ANO", "MODELO", "PLACA", "STATUS", "DIARIA"),
    "locacao": ("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO", "DATALOCACAO",
                "DATAENTREGA", "TOTAL"),
    "contratos": ("IDCONTRATO", "IDCLIENTE", "DATACADASTRO", "CONTRATO"),
}


def keep_status(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep rows whose (already upper-cased) status equals ``value`` exactly:
    no trimming, accents count, NULL is dropped."""
    return df.where(F.col(col) == F.lit(value))


def _with_ingest(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    keep = list(cols) + ([INGEST_DATE] if INGEST_DATE in df.columns else [])
    return df.select(*keep)


def clean_customers(bronze: DataFrame, keep_active: bool = True) -> DataFrame:
    df = bronze.withColumns({
        "DATACADASTRO": epoch_ms_to_date("DATACADASTRO"),
        "DATANASCIMENTO": epoch_ms_to_date("DATANASCIMENTO"),
        "STATUS": F.upper("STATUS"),
    })
    if keep_active:
        df = keep_status(df, "STATUS", ACTIVE_STATUS)
    return _with_ingest(df, SILVER_COLUMNS["clientes"])


def clean_vehicles(bronze: DataFrame, keep_available: bool = True) -> DataFrame:
    df = bronze.withColumns({
        "MODELO": F.upper("MODELO"),
        "STATUS": F.upper("STATUS"),
        "DIARIA": to_money("DIARIA"),
    })
    if keep_available:
        df = keep_status(df, "STATUS", AVAILABLE_STATUS)
    return _with_ingest(df, SILVER_COLUMNS["veiculos"])


def clean_agents(bronze: DataFrame, keep_active: bool = True) -> DataFrame:
    df = bronze.withColumns({"FILIAL": F.upper("FILIAL"), "STATUS": F.upper("STATUS")})
    if keep_active:
        df = keep_status(df, "STATUS", ACTIVE_STATUS)
    return _with_ingest(df, SILVER_COLUMNS["despachantes"])


def clean_rentals(bronze: DataFrame) -> DataFrame:
    df = bronze.withColumns({
        "DATALOCACAO": epoch_ms_to_date("DATALOCACAO"),
        "DATAENTREGA": epoch_ms_to_date("DATAENTREGA"),
        "TOTAL": to_money("TOTAL"),
    })
    return _with_ingest(df, SILVER_COLUMNS["locacao"])


def clean_contracts(bronze: DataFrame) -> DataFrame:
    """Upper-case the column names and parse the day-first registration date;
    contract text is kept as it is."""
    df = uppercase_names(bronze.drop("_id"))
    if "INGEST_DATE" in df.columns:
        df = df.withColumnRenamed("INGEST_DATE", INGEST_DATE)
    df = df.withColumn("DATACADASTRO", parse_day_first("DATACADASTRO"))
    return _with_ingest(df, SILVER_COLUMNS["contratos"])


SILVER_RULES = {
    "clientes": clean_customers,
    "despachantes": clean_agents,
    "veiculos": clean_vehicles,
    "locacao": clean_rentals,
    "contratos": clean_contracts,
}
