"""Lenient-but-checked reading of numeric and time fields of tick messages.

A message is parsed once with ``from_json``.  Text fields are read as
strings; the two numeric fields are read as ``VARIANT`` so the JSON type of
the token is known exactly (a quoted ``"1e3"`` is text, a bare ``1e3`` is a
number).  Each reader returns a ``(value, valid)`` pair of columns so that a
caller can tell *absent* from *present but invalid*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a tick stamp: whole seconds or exactly six fraction digits.
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\z"
# A plain decimal number held in a JSON string: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Texts that count as "no value" for price and volume.
EMPTY_TEXTS = ("", "null")

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_WIDE_DECIMAL = "decimal(38,18)"


_END = "end"


def sole_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as the first element of an array that a marker element ends.

    The parser alone stops after the first value of a text and ignores what
    follows.  Within an array, anything after the object either breaks the array
    or becomes an element of its own; ``is_sole_object`` tells.
    """
    name = schema.fields[0].name
    # Strict JSON: Spark's parser accepts single-quoted strings unless told not to.
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{name}":"{_END}"}}]')), T.ArrayType(schema), {"allowSingleQuotes": "false"})


def is_sole_object(text: Column, parsed: Column) -> Column:
    """Whether ``text``, parsed by ``sole_object``, is exactly one JSON object."""
    starts = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(starts & (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def token_parts(v: Column) -> dict[str, Column]:
    """What the value checks need from one ``VARIANT`` token, computed once per row.

    ``absent`` (missing or JSON null), ``kind`` (STRING, NUMBER or OTHER),
    ``text`` (the string value) and ``number`` (the value as a wide decimal,
    null when it does not fit) and ``double`` (the value as a double).
    """
    schema = F.schema_of_variant(v)
    kind = (
        F.when(schema == F.lit("STRING"), F.lit("STRING"))
        .when(schema.isin(*_NUMERIC_KINDS) | schema.startswith("DECIMAL"), F.lit("NUMBER"))
        .otherwise(F.lit("OTHER"))
    )
    return {
        "absent": v.isNull() | F.is_variant_null(v),
        "kind": kind,
        "text": F.try_variant_get(v, "$", "string"),
        "number": F.try_variant_get(v, "$", _WIDE_DECIMAL),
        "double": F.try_variant_get(v, "$", "double"),
    }


def _empty(p: dict[str, Column]) -> Column:
    return p["absent"] | ((p["kind"] == F.lit("STRING")) & p["text"].isin(*EMPTY_TEXTS))


def _plain_text(p: dict[str, Column]) -> Column:
    return (p["kind"] == F.lit("STRING")) & p["text"].rlike(PLAIN_DECIMAL_PATTERN)


def price_value(p: dict[str, Column]) -> tuple[Column, Column]:
    """Price from token parts: empty -> 0.0; a number or plain decimal text; must be finite."""
    parsed = (
        F.when(_empty(p), F.lit(0.0))
        .when(_plain_text(p), p["text"].try_cast("double"))
        .when(p["kind"] == F.lit("NUMBER"), p["double"])
    )
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return parsed, finite


def volume_value(p: dict[str, Column]) -> tuple[Column, Column]:
    """Volume from token parts: empty -> 0; truncated toward zero; must fit in 64 bits."""
    # the digits after the point are cut from the text, as a cast would round those beyond the type's scale
    whole = F.regexp_replace(p["text"], r"\..*\z", "")
    plain = p["kind"].isin("STRING", "NUMBER") & p["text"].rlike(PLAIN_DECIMAL_PATTERN)
    as_decimal = (
        F.when(plain & whole.isin("", "+", "-"), F.lit(0))
        .when(plain, whole.try_cast("decimal(38,0)"))
        .when(p["kind"] == F.lit("NUMBER"), p["number"])
    )
    parsed = F.when(_empty(p), F.lit(0).cast("bigint")).otherwise(as_decimal.try_cast("bigint"))
    return parsed, parsed.isNotNull()


def stamp_field(text: Column) -> tuple[Column, Column]:
    """Wall clock (``TIMESTAMP_NTZ``) of a stamp string, strictly checked.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm:ss.SSSSSS`` naming a
    real date and a time from 00:00:00 to 23:59:59.999999.
    """
    shaped = text.rlike(STAMP_PATTERN)
    ntz = F.when(shaped, text.try_cast("timestamp_ntz"))
    return ntz, ntz.isNotNull()
