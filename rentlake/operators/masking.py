"""Bronze rules: pseudonymise and redact personal data, drop store ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import mask_taxpayer_numbers, pseudonymize
from rentlake.specs import REDACTED_NAME, REDACTED_PHONE


def pseudonymize_columns(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Replace each column by its MD5 digest, in place (NULL stays NULL)."""
    return df.withColumns({c: pseudonymize(c) for c in cols})


def redact(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Overwrite columns with constants, NULLs included."""
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def drop_columns(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.drop(*cols)


def mask_customers(raw: DataFrame) -> DataFrame:
    """Bronze customers: digest CPF and CNH, redact NOME and TELEFONE."""
    df = pseudonymize_columns(raw, ("CPF", "CNH"))
    return redact(df, {"NOME": REDACTED_NAME, "TELEFONE": REDACTED_PHONE})


def mask_agents(raw: DataFrame) -> DataFrame:
    """Bronze agents: redact NOME; everything else passes through."""
    return redact(raw, {"NOME": REDACTED_NAME})


def drop_document_id(raw: DataFrame) -> DataFrame:
    """Bronze contracts: drop the document store's ``_id``; text is not masked."""
    return drop_columns(raw, ("_id",))


def pass_through(raw: DataFrame) -> DataFrame:
    """Bronze vehicles and rentals: rows are carried unchanged."""
    return raw


#: The renter's name in a contract text stands between these.
RENTER_NAME = r"(?s)(LOCATÁRIO: ).*?(, CPF)"


def mask_contract_texts(contracts: DataFrame) -> DataFrame:
    """Redact the renter's name in contract texts and digest taxpayer numbers,
    as the customer table has them. All other text stays."""
    unnamed = F.regexp_replace("CONTRATO", RENTER_NAME, f"$1{REDACTED_NAME}$2")
    # two steps, so that the text is rewritten once
    return contracts.withColumn("CONTRATO", unnamed).withColumn("CONTRATO", mask_taxpayer_numbers("CONTRATO"))


BRONZE_RULES = {
    "clientes": mask_customers,
    "despachantes": mask_agents,
    "veiculos": pass_through,
    "locacao": pass_through,
    "contratos": drop_document_id,
}
