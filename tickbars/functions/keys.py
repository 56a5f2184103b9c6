"""Instrument keys: catalog ``VENUE_code`` fields and product letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_parts(key: Column | str) -> Column:
    """Split a catalog key on every ``_`` and drop empty parts at the end only.

    ``SQX_kx_`` gives ``[SQX, kx]`` and ``_kx2405`` gives ``["", kx2405]``.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.split(F.regexp_replace(col, "_+$", ""), "_", -1)


def code_of_key(key: Column | str) -> Column:
    """Instrument code a catalog key yields, or null when it yields none.

    A key yields its second part when exactly two parts are left.  A key made
    only of underscores (or empty) leaves no part.
    """
    parts = key_parts(key)
    stripped = F.regexp_replace(F.col(key) if isinstance(key, str) else key, "_+$", "")
    n = F.when(stripped == F.lit(""), F.lit(0)).otherwise(F.size(parts))
    return F.when(n == 2, F.element_at(parts, 2))


def part_count(key: Column | str) -> Column:
    """Number of parts a catalog key leaves after the split rule (0 when empty)."""
    col = F.col(key) if isinstance(key, str) else key
    stripped = F.regexp_replace(col, "_+$", "")
    return F.when(stripped == F.lit(""), F.lit(0)).otherwise(F.size(key_parts(col))).cast("int")


def series_key(exchange: Column | str, code: Column | str) -> Column:
    """Catalog-style key ``exchange_code``; null when either part is null."""
    e = F.col(exchange) if isinstance(exchange, str) else exchange
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(e, F.lit("_"), c)


def product_of_code(code: Column | str) -> Column:
    """Letters before the first digit; null when there is no digit or no leading letter."""
    col = F.col(code) if isinstance(code, str) else code
    letters = F.regexp_extract(col, r"^(\p{L}+)[^\p{N}]*\p{N}", 1)
    return F.when(letters != F.lit(""), letters)
