"""Landing jobs: relational extracts and contract documents into raw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.functions.dates import parse_day_first
from rentlake.plans import layers, sql
from rentlake.plans.lake import TABLES, Lake, ingest_days, run_bronze, validate_day
from rentlake.sinks.files import deal_by, unsorted_days
from rentlake.sinks.groups import distinct_rows
from rentlake.sinks.scratch import scratch_dir
from rentlake.sources import extended_json
from rentlake.sources.documents import read_documents
from rentlake.sources.tables import LandedTables, RawTables
from rentlake.specs import CODEC, INGEST_DATE, INITIAL_LOAD_DAY, RELATIONAL

DOCUMENT_FIELDS = ("idcliente", "idcontrato", "datacadastro", "contrato", "observacao")


def as_documents(contratos: DataFrame) -> DataFrame:
    """Rows in the exported document shape: ``_id`` ({"$oid": ...}) and the
    five contract fields."""
    return contratos.select("_id", *DOCUMENT_FIELDS)


def land_documents(documents: DataFrame, raw_dir: str, day: str) -> str:
    """Append documents as uncompressed JSON Lines under
    ``<raw_dir>/ingest_date=<day>``, where ``LandedTables`` finds them.

    Every file gets a new unique name and no success marker is written, so
    files already in the directory are never altered or replaced. Returns the
    day's directory.
    """
    validate_day(day)
    target = f"{raw_dir.rstrip('/')}/{INGEST_DATE}={day}"
    (documents.write.mode("append").option("compression", "none")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").json(target))
    return target


def land_contract_documents(spark: SparkSession, source_dir: str,
                            day: str = INITIAL_LOAD_DAY) -> DataFrame:
    """Land one day's exported contract documents as JSON in a new raw
    directory and read them back (one row per landed document)."""
    raw = RawTables(spark, source_dir)
    docs = as_documents(raw.snapshot("contratos", day))
    target = land_documents(docs, f"{scratch_dir(spark, 'land')}/raw/contratos", day)
    back = read_documents(spark, target)
    return back.select(F.col("_id")["$oid"].alias("oid"), *DOCUMENT_FIELDS)


LAND_CONTRACT_DOCUMENTS_SQL = (
    "SELECT _id['$oid'] AS oid, idcliente, idcontrato, datacadastro, contrato, observacao "
    f"FROM contratos WHERE ingest_date = '{INITIAL_LOAD_DAY}'")


def write_pretty_documents(documents: DataFrame, path: str, documents_per_file: int = 1000) -> None:
    """Write documents as pretty-printed JSON arrays, several per file.

    Rows are dealt round-robin into ``ceil(n / documents_per_file)`` groups by
    their position (never by content, so repeated documents spread out too);
    each group becomes one multi-line JSON array in its own file.
    """
    total = documents.count()
    groups = max(1, -(-total // documents_per_file))
    doc = F.to_json(F.struct(*[F.col(c) for c in documents.columns]), {"pretty": "true"})
    grouped = (documents.select(F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("g"),
                                doc.alias("d"))
               .groupBy("g").agg(F.concat(F.lit("[\n"), F.concat_ws(",\n", F.collect_list("d")),
                                          F.lit("\n]")).alias("value")))
    grouped.write.mode("overwrite").partitionBy("g").text(path)


def contract_documents_json_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every contract row as JSON in both layouts (one document per line;
    pretty-printed arrays over many lines) and read both back with the one
    document schema."""
    raw = RawTables(spark, source_dir)
    docs = as_documents(raw.contratos())
    root = scratch_dir(spark, "documents")
    docs.write.mode("overwrite").json(f"{root}/lines")
    write_pretty_documents(docs, f"{root}/pretty")
    out = None
    for layout, multi in (("lines", False), ("pretty", True)):
        back = read_documents(spark, f"{root}/{layout}", multi_line=multi)
        rows = back.select(F.lit(layout).alias("layout"), F.col("_id")["$oid"].alias("oid"),
                           *DOCUMENT_FIELDS)
        out = rows if out is None else out.unionByName(rows)
    return out


CONTRACT_DOCUMENTS_JSON_READ_SQL = " UNION ALL ".join(
    f"SELECT '{layout}' AS layout, _id['$oid'] AS oid, idcliente, idcontrato, datacadastro, "
    f"contrato, observacao FROM contratos" for layout in ("lines", "pretty"))


def typed_documents(contratos: DataFrame, spelling: str) -> DataFrame:
    """Contract documents as the store types them: customer numbers are long
    integers and registration days dates, where the exported text is one."""
    number, day = F.col("idcliente"), parse_day_first("datacadastro")
    is_number = number.rlike(r"^(0|-?[1-9][0-9]*)\z") & number.try_cast("bigint").isNotNull()
    return contratos.select(
        "_id", extended_json.either(F.when(is_number, extended_json.wrap_number(number, spelling)), number).alias("idcliente"),
        "idcontrato", extended_json.either(extended_json.wrap_date(day, spelling), F.col("datacadastro")).alias("datacadastro"),
        "contrato", "observacao")


def contract_collection_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dump the whole contract collection in each spelling of extended JSON and
    load the dumps again. All give the same rows."""
    contratos, root = RawTables(spark, source_dir).contratos(), scratch_dir(spark, "collection")
    out = None
    for spelling in extended_json.SPELLINGS:
        extended_json.write_collection(typed_documents(contratos, spelling), f"{root}/{spelling}")
        back = extended_json.read_collection(spark, f"{root}/{spelling}", "_id string, idcliente string, idcontrato string, "
                                             "datacadastro date, contrato string, observacao string")
        rows = back.select(F.lit(spelling).alias("dump"), F.col("_id").alias("oid"), *back.columns[1:])
        out = rows if out is None else out.unionByName(rows)
    return out


CONTRACT_COLLECTION_IMPORT_SQL = " UNION ALL ".join(
    f"SELECT '{spelling}' AS dump, _id['$oid'] AS oid, idcliente, idcontrato, {sql.day_first('datacadastro')} AS datacadastro, "
    f"contrato, observacao FROM contratos" for spelling in extended_json.SPELLINGS)


def extract_tables(sources: dict[str, DataFrame], raw_root: str, day: str) -> dict[str, str]:
    """Copy operational tables into ``<raw_root>/<table>/ingest_date=<day>`` as
    Parquet, replacing only that day's directory. ``sources`` may come from
    ``rentlake.sources.extract_table`` (JDBC) or any other reader."""
    validate_day(day)
    out = {}
    for name, df in sources.items():
        target = f"{raw_root.rstrip('/')}/{name}/{INGEST_DATE}={day}"
        df.drop(INGEST_DATE).write.mode("overwrite").parquet(target)
        out[name] = target
    return out


def extract_relational_tables(spark: SparkSession, source_dir: str,
                              day: str = INITIAL_LOAD_DAY) -> DataFrame:
    """Copy the four relational tables' rows of ``day`` into dated raw
    directories and report, per table, the rows that landed."""
    raw = RawTables(spark, source_dir)
    root = f"{scratch_dir(spark, 'extract')}/raw"
    targets = extract_tables({t.name: raw.snapshot(t.name, day) for t in RELATIONAL}, root, day)
    out = None
    for name, path in targets.items():
        cnt = spark.read.parquet(path).groupBy().count().select(
            F.lit(name).alias("table"), F.lit(day).alias("ingest_date"),
            F.col("count").alias("rows"))
        out = cnt if out is None else out.unionByName(cnt)
    return out


EXTRACT_RELATIONAL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS \"table\", '{INITIAL_LOAD_DAY}' AS ingest_date, count(*) AS rows "
    f"FROM {t.name} WHERE ingest_date = '{INITIAL_LOAD_DAY}'" for t in RELATIONAL)


def land_all_days(raw: RawTables, root: str) -> LandedTables:
    """Land every day of the five source tables, each in its own folder."""
    with unsorted_days(raw.spark):
        for name in TABLES:
            writer = deal_by(raw.table(name), INGEST_DATE).write.mode("overwrite").partitionBy(INGEST_DATE)
            if name == "contratos":
                writer.option("compression", "none").json(f"{root}/{name}")
            else:
                writer.parquet(f"{root}/{name}", compression=CODEC)
    return LandedTables(raw.spark, root)


def landing_to_bronze_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every day's rows and documents, build bronze from the landed files
    alone, and report each bronze table's days, rows and distinct rows."""
    root = scratch_dir(spark, "landing")
    landed = land_all_days(RawTables(spark, source_dir), f"{root}/raw")
    lake = Lake(f"{root}/lake")
    run_bronze(spark, landed, lake, ingest_days(landed), count=False)
    out = None
    for name in TABLES:
        bronze = lake.bronze(spark, name)
        row = (bronze.agg(F.count_distinct(INGEST_DATE).alias("days"), F.count(F.lit(1)).alias("rows"))
               .crossJoin(distinct_rows(bronze).agg(F.count(F.lit(1)).alias("distinct_rows"))).select(F.lit(name).alias("table"), "*"))
        out = row if out is None else out.unionByName(row)
    return out


LANDING_TO_BRONZE_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(DISTINCT ingest_date) AS days, CAST(sum(n) AS BIGINT) AS rows, "
    f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM ({bronze}) b GROUP BY ALL) g"
    for name, bronze in (("clientes", layers.BRONZE_CUSTOMERS_SQL), ("despachantes", layers.BRONZE_AGENTS_SQL),
                         ("veiculos", layers.BRONZE_VEHICLES_SQL), ("locacao", layers.BRONZE_RENTALS_SQL),
                         ("contratos", layers.BRONZE_CONTRACTS_SQL)))
