"""Data-quality checks over the raw extracts and the silver history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.functions.dates import epoch_ms_to_date, ingest_day, parse_day_first
from rentlake.functions.text import carries_taxpayer_number, pseudonymize, trim_spaces
from rentlake.specs import INGEST_DATE, TableSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(df: DataFrame, table: str, names: list[str]) -> DataFrame:
    """One-row DataFrame of counts (columns ``names``) to (table, rule, violations)."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table"), "rule", F.col("violations").cast("bigint"))


def column_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL and maximum-length violations of one table, in one scan."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in spec.not_null]
    aggs += [F.count_if(F.length(c) > n).alias(f"max_length:{c}")
             for c, n in spec.max_length.items()]
    counts = df.agg(*aggs)
    return _unpivot_counts(counts, spec.name, [a for a in counts.columns])


def primary_key_rule(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key holds two or more distinct rows on the same ingest day.

    Rows of one key and day are compared by a 64-bit hash of all columns, nulls
    and their places included. So one small aggregate per key and day is
    shuffled, never the rows themselves."""
    digest = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_key = df.groupBy(*spec.key, INGEST_DATE).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(digest).alias("_low"), F.max(digest).alias("_high"))
    total = per_key.agg(F.coalesce(F.sum(F.when(F.col("_low") < F.col("_high"), F.col("_rows"))), F.lit(0)).alias("violations"))
    return total.select(F.lit(spec.name).alias("table"), F.lit("primary_key").alias("rule"),
                        "violations")


def foreign_key_rules(rentals: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Rental rows whose id appears in no parent row, for each id column in
    ``parents``. All columns are counted in one pass, per referenced id, and
    the parents' known ids are set against these counts. So an id that many
    rentals share is one row here."""
    used = rentals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in parents])).alias("ref")).select("ref.*")
    used = used.groupBy("column", "id").agg(F.count(F.lit(1)).alias("n"))
    known = _union([parent.select(F.lit(c).alias("column"), F.col(c).alias("id")) for c, parent in parents.items()])
    known = known.groupBy("column", "id").agg(F.lit(0).cast("bigint").alias("n"))
    every = used.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
    per_id = every.groupBy("column", "id").agg(F.sum("n").alias("n"), (F.bool_or("known") & F.col("id").isNotNull()).alias("known"))
    unknown = {c: F.sum(F.when((F.col("column") == c) & ~F.col("known"), F.col("n"))) for c in parents}
    counts = per_id.agg(*[F.coalesce(n, F.lit(0)).alias(f"foreign_key:{c}") for c, n in unknown.items()])
    return _unpivot_counts(counts, "locacao", counts.columns)


def constraint_report(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Violations of the source database's declared constraints: one row per
    table and rule (NOT NULL, maximum length, primary key, three foreign keys
    of rentals), zero counts included."""
    parts = []
    for name in ("clientes", "despachantes", "veiculos", "locacao"):
        df, spec = tables[name], specs[name]
        parts += [column_rules(df, spec), primary_key_rule(df, spec)]
    parts.append(foreign_key_rules(tables["locacao"], {
        "IDCLIENTE": tables["clientes"], "IDDESPACHANTE": tables["despachantes"], "IDVEICULO": tables["veiculos"]}))
    return _union(parts)


def duplicate_keys(silver: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Keys with two or more rows in the silver history, per table."""
    parts = [
        silver[t].groupBy(F.col(k).alias("key_value")).agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2).select(F.lit(t).alias("table"), "key_value", "versions")
        for t, k in keys.items()
    ]
    return _union(parts)


def orphan_rentals(locacao: DataFrame, clientes: DataFrame, despachantes: DataFrame,
                   veiculos: DataFrame) -> DataFrame:
    """Rentals naming a customer, agent or vehicle that no extract contains;
    one row per distinct rental reference and missing dimension.

    The unknown ids are found among the distinct ids first. They are few, so
    the rentals themselves only meet a short list, and no busy customer or
    agent becomes a large join partition."""
    refs = locacao.select("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO").distinct()
    parts = []
    for col, parent, label in (("IDCLIENTE", clientes, "cliente"),
                               ("IDDESPACHANTE", despachantes, "despachante"),
                               ("IDVEICULO", veiculos, "veiculo")):
        unknown = (locacao.select(col).distinct().join(parent.select(col).distinct(), col, "left_anti")
                   .withColumnRenamed(col, "unknown"))
        parts.append(refs.join(unknown, F.col(col).eqNullSafe(F.col("unknown")), "left_semi")
                     .select("IDLOCACAO", "IDCLIENTE", "IDDESPACHANTE", "IDVEICULO",
                             F.lit(label).alias("missing")))
    return _union(parts)


def status_values_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every stored status spelling per table with its row count and whether
    the silver filter (upper case equal to the kept value) keeps it."""
    parts = [
        df.groupBy(F.col("STATUS").alias("status")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table"), "status", "rows",
                F.coalesce(F.upper("status") == F.lit(kept), F.lit(False)).alias("kept"))
        for t, (df, kept) in tables.items()
    ]
    return _union(parts)


def late_arrivals(locacao: DataFrame, after_day: str) -> DataFrame:
    """Distribution of days between the business event (return day if known,
    else rental day) and the extract's ingest day, after ``after_day``."""
    event = F.coalesce(epoch_ms_to_date("DATAENTREGA"), epoch_ms_to_date("DATALOCACAO"))
    lag = F.datediff(ingest_day(INGEST_DATE), event)
    return (locacao.where(F.col(INGEST_DATE) > F.lit(after_day))
            .select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
            .groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows")))


def ingest_volume(tables: dict[str, tuple[DataFrame, F.Column]]) -> DataFrame:
    """Rows and distinct keys landed per table and ingest day."""
    parts = [
        df.groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct(key).alias("keys"))
        .select(F.lit(t).alias("table"), INGEST_DATE, "rows", "keys")
        for t, (df, key) in tables.items()
    ]
    return _union(parts)


def bad_dates(texts: dict[str, DataFrame]) -> DataFrame:
    """Registration-date texts that do not parse as dd/MM/yyyy, per source.
    Each input has a ``datacadastro`` text column."""
    parts = [
        df.where(F.col("datacadastro").isNotNull() & parse_day_first("datacadastro").isNull())
        .groupBy("datacadastro").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(src).alias("source"), "datacadastro", "rows")
        for src, df in texts.items()
    ]
    return _union(parts)


def duplicate_customers_by_cpf(clientes: DataFrame) -> DataFrame:
    """Customer ids sharing one pseudonymised CPF. Distinct (digest, id) pairs
    come first, so a customer's many versions count once; each group's id
    list holds distinct ids only."""
    pairs = (clientes.select(pseudonymize("CPF").alias("cpf_digest"), "IDCLIENTE")
             .where(F.col("cpf_digest").isNotNull()).distinct())
    return (pairs.groupBy("cpf_digest")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("IDCLIENTE")).alias("ids"))
            .where(F.col("customers") >= 2))


def orphan_contracts(contratos: DataFrame, clientes: DataFrame) -> DataFrame:
    """Contract documents whose customer reference is missing, not a number or
    names no known customer."""
    ref = trim_spaces("idcliente")
    pairs = contratos.select("idcontrato", "idcliente").distinct()
    reasoned = pairs.withColumn(
        "reason",
        F.when(ref.isNull() | (ref == ""), "missing")
        .when(~ref.rlike(r"^[0-9]+\z"), "not_a_number"))
    known = clientes.select(F.col("IDCLIENTE").alias("_id")).distinct()
    digits = (reasoned.where(F.col("reason").isNull())
              .withColumn("_id", ref.try_cast("bigint"))
              .join(known, "_id", "left_anti")
              .select("idcontrato", "idcliente", F.lit("unknown_customer").alias("reason")))
    return reasoned.where(F.col("reason").isNotNull()).unionByName(digits)


def contract_pii_scan(contratos: DataFrame) -> DataFrame:
    """Documents per ingest day and how many still carry a taxpayer number."""
    return contratos.groupBy(INGEST_DATE).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(carries_taxpayer_number("contrato")).alias("with_cpf"))
