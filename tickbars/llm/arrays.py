"""Column helpers for work inside one row's arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often and wherever ``body`` uses it.

    A lambda that refers to a computed array would otherwise compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_words(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
