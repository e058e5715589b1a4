"""A store of texts that knows which letter triples each of its files holds.

A text that contains a term contains all of the term's triples. So a search need
only open files that hold all of them. The triples of each file lie in a small
table beside the texts. Files without an entry there, such as those that arrived
since, are always searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.sinks.scratch import entries, path_exists

TRIPLES = "_triples"


def letter_triples(text: Column) -> Column:
    """Hashes of the different runs of three characters; none if it is shorter."""
    letters = F.split(text, "")

    def runs(c: Column) -> Column:
        return F.when(F.size(c) < 3, F.array().cast("array<int>")).otherwise(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.size(c) - 3), lambda i: F.hash(F.concat(c[i], c[i + 1], c[i + 2])))))

    return F.transform(F.array(letters), runs)[0]


def _files(spark: SparkSession, path: str) -> list[str]:
    return [e.name for e in entries(spark, path) if not e.name.startswith(("_", "."))]


def _index(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(f"{path}/{TRIPLES}") if path_exists(spark, f"{path}/{TRIPLES}") else None


def index_texts(spark: SparkSession, path: str, column: str) -> None:
    """Record the triples of all files that have no entry yet."""
    known = _index(spark, path)
    done = {r[0] for r in known.select("file").collect()} if known else set()
    new = [f"{path}/{name}" for name in _files(spark, path) if name not in done]
    if new:
        (spark.read.parquet(*new).select(F.col("_metadata.file_name").alias("file"), F.explode_outer(letter_triples(F.col(column))).alias("triple"))
         .groupBy("file").agg(F.collect_set("triple").alias("triples"))
         .write.mode("append").parquet(f"{path}/{TRIPLES}"))


def files_to_search(spark: SparkSession, path: str, term: str) -> list[str]:
    """Names of the files that may hold the term."""
    names, known = _files(spark, path), _index(spark, path)
    if known is None:
        return names
    lacks = F.size(F.array_except(letter_triples(F.lit(term)), "triples")) > 0
    ruled_out = {r[0] for r in known.where(lacks).select("file").collect()}
    return [name for name in names if name not in ruled_out]


def search_texts(spark: SparkSession, path: str, column: str, term: str) -> DataFrame:
    """The stored rows whose text contains the term, as it stands, with
    ``occurrences``: how often it does, without overlap."""
    if not term:
        raise ValueError("the term is empty")
    found = [f"{path}/{name}" for name in files_to_search(spark, path, term)]
    rows = spark.read.parquet(*found) if found else spark.read.parquet(path).limit(0)
    without = F.replace(F.col(column), F.lit(term), F.lit(""))
    return rows.where(F.col(column).contains(term)).withColumn(
        "occurrences", ((F.length(column) - F.length(without)) / len(term)).cast("bigint"))
