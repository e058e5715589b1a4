"""Encoding and decoding of contract messages (JSON objects in bytes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.specs import MESSAGE_FIELDS


def message_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _one_object(text: Column, kind: str) -> Column:
    """A text that is exactly one JSON object, apart from white space around
    it, parsed as ``kind``; else NULL.

    Spark's parser stops at the end of the first value. So the text is parsed as
    the first element of an array that ends in the text's own hash: if the text
    holds a second value, or closes the array, the hash isn't the second element.
    """
    digest = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"digest":"'), digest, F.lit('"}]')), f"array<{kind}>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # as an array's only element, the parsed text is looked at twice but made once
    return F.transform(F.array(listed), lambda x: F.when((F.size(x) == 2) & (x[1]["digest"] == digest), x[0]))[0]


def object_keys(text: Column) -> Column:
    """The top-level keys and values of a text that is exactly one JSON object;
    else NULL."""
    return _one_object(text, "map<string,string>")


def decode_message(value: Column | str) -> Column:
    """Message bytes to a struct of the four contract fields.

    Keys match case-sensitively; missing keys and JSON nulls give NULL; extra
    keys are ignored. Values that are not UTF-8 text of exactly one JSON object
    give four NULLs.
    """
    fields = ",".join(f"{f}:string" for f in (*MESSAGE_FIELDS, "digest"))
    parsed = _one_object(message_text(value), f"struct<{fields}>")
    return F.struct(*[parsed[f].alias(f) for f in MESSAGE_FIELDS])


def encode_message(*cols: str) -> Column:
    """Pack the given columns into one JSON object as UTF-8 bytes (NULL fields
    are omitted)."""
    names = cols or MESSAGE_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in names])).cast("binary")
