"""Parquet table and daily-snapshot readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.specs import INGEST_DATE, SPECS, TOPIC_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Columns are matched by name, so a file with reordered columns reads the
    same. A missing declared column raises instead of shifting values.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from input: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        actual = df.schema[f.name].dataType
        cols.append((c if actual == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-table Parquet scan, conformed to ``schema`` when one is given."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


class RawTables:
    """The raw extracts of the rental business, one Parquet table each.

    ``path_template`` maps a table name to its location; by default
    ``<root>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str,
                 path_template: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path_template = path_template

    def path(self, name: str) -> str:
        return self.path_template.format(root=self.root, name=name)

    def table(self, name: str) -> DataFrame:
        schema = SPECS[name].schema if name in SPECS else None
        if name == "contratos_stream":
            schema = TOPIC_SCHEMA
        return read_table(self.spark, self.path(name), schema)

    def snapshot(self, name: str, day: str) -> DataFrame:
        return self.table(name).where(F.col(INGEST_DATE) == F.lit(day))

    def clientes(self) -> DataFrame:
        return self.table("clientes")

    def despachantes(self) -> DataFrame:
        return self.table("despachantes")

    def veiculos(self) -> DataFrame:
        return self.table("veiculos")

    def locacao(self) -> DataFrame:
        return self.table("locacao")

    def contratos(self) -> DataFrame:
        return self.table("contratos")

    def contratos_stream(self) -> DataFrame:
        return self.table("contratos_stream")


class LandedTables(RawTables):
    """The raw area as the landing jobs leave it: ``<root>/<table>``, with one
    ``ingest_date=<day>`` folder for each day. Contract documents are JSON
    Lines, the relational tables Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "{root}/{name}")

    def table(self, name: str) -> DataFrame:
        schema = SPECS[name].schema
        reader = self.spark.read.schema(schema)
        landed = reader.json(self.path(name)) if name == "contratos" else reader.parquet(self.path(name))
        return conform(landed, schema)
