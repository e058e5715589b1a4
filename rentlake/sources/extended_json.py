"""Dumps of a document collection in extended JSON.

Extended JSON keeps the types that plain JSON lacks by wrapping values in
objects: ``{"$oid": "5f…"}``, ``{"$numberLong": "7"}``, ``{"$date": …}``. Dumps
spell them in three ways, by the tool's age and settings:

* ``canonical`` wraps every number and gives dates as wrapped milliseconds
* ``relaxed`` leaves numbers plain and gives dates from 1970 on as ISO text
* ``legacy`` wraps long numbers and gives dates as plain milliseconds

A pretty-printed dump holds one document after another, each ending in a line
with nothing but its closing brace. The reader cuts files at these lines, so one
large dump is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPELLINGS = ("canonical", "relaxed", "legacy")
#: Wrappers of numbers, ids and such, whose content is the value as text.
WRAPPERS = ("$oid", "$numberLong", "$numberInt", "$numberDecimal", "$numberDouble")
MS_PER_DAY = 86_400_000


def wrap_number(text: Column, spelling: str) -> Column:
    """JSON for a whole number given as text."""
    return text if spelling == "relaxed" else F.concat(F.lit('{"$numberLong":"'), text, F.lit('"}'))


def wrap_date(day: Column, spelling: str) -> Column:
    """JSON for midnight UTC of a date."""
    ms = (F.unix_date(day).cast("bigint") * MS_PER_DAY).cast("string")
    canonical = F.concat(F.lit('{"$date":{"$numberLong":"'), ms, F.lit('"}}'))
    if spelling == "canonical":
        return canonical
    if spelling == "legacy":
        return F.concat(F.lit('{"$date":'), ms, F.lit("}"))
    iso = F.concat(F.lit('{"$date":"'), day.cast("string"), F.lit('T00:00:00Z"}'))
    return F.when(F.year(day).between(1970, 9999), iso).otherwise(canonical)


def either(json: Column, text: Column) -> Column:
    """A field that holds the typed value ``json``, or where that is null a text."""
    return F.coalesce(F.parse_json(json), text.cast("variant"))


def write_collection(documents: DataFrame, path: str) -> None:
    """Write one pretty-printed document per row, many to a file. Fields that
    are null are left out."""
    documents.select(F.to_json(F.struct(*documents.columns), {"pretty": "true"}).alias("value")).write.text(path)


def _value(document: Column, field: T.StructField) -> Column:
    """A field of a document as the type that is asked for."""
    def at(*names: str) -> Column:
        path = "$" + "".join(f"['{n}']" for n in (field.name, *names))
        return F.try_variant_get(document, path, "string")

    if isinstance(field.dataType, (T.DateType, T.TimestampType)):
        # plain text is no date, and milliseconds are no ISO text
        spelt = F.coalesce(at("$date", "$numberLong"), at("$date"))
        ms = F.coalesce(spelt.try_cast("bigint"), F.unix_millis(F.try_to_timestamp(spelt)))
        if isinstance(field.dataType, T.TimestampType):
            return F.timestamp_millis(ms)
        return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))
    text = F.coalesce(*[at(w) for w in WRAPPERS], at())
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def read_collection(spark: SparkSession, path: str, schema: T.StructType | str, pretty: bool = True) -> DataFrame:
    """Read a dump in any of the three spellings, even mixed.

    ``schema`` names the wanted fields of the documents. A typed value reads as
    text too, digit for digit; one that doesn't fit its type is null, as is a
    missing one. What is no JSON object gives a row of nulls. With
    ``pretty=False``, each line holds a document.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    lines = spark.read.option("lineSep", "\n}\n" if pretty else "\n").text(path).where(F.trim("value", F.lit(" \n\r\t")) != "")
    # the end of a file may lack its line feed, and then still has the brace
    text = F.when(F.col("value").rlike(r"\n\}\s*\z"), F.col("value")).otherwise(F.concat("value", F.lit("\n}"))) if pretty else F.col("value")
    document = lines.select(F.try_parse_json(text).alias("document"))
    return document.select(*[_value(F.col("document"), f).alias(f.name) for f in schema])
