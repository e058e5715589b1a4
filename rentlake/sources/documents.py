"""Contract documents exported by the document store as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentlake.specs import DOCUMENT_SCHEMA


def read_documents(spark: SparkSession, path: str, multi_line: bool = False,
                   schema: T.StructType | None = DOCUMENT_SCHEMA) -> DataFrame:
    """Read contract JSON documents with one explicit schema.

    ``multi_line=False`` reads JSON Lines (one document per line, splittable).
    ``multi_line=True`` reads pretty-printed files holding one document or a
    JSON array of documents per file. Note that a JSON Lines file read with
    ``multi_line=True`` yields only its first document, so the flag must match
    the layout. ``schema=None`` falls back to inference (an extra pass).
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
