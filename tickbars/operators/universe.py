"""Instrument universe: catalog keys, subscribed codes and the subscription.

The catalog is a snapshot of a key-value hash whose fields are normally
``VENUE_code``.  The subscribed universe is the set of codes the split rule
yields (see ``functions.keys.code_of_key``); the subscription keeps a tick
when its broker routing key equals one of those codes exactly, whatever the
venue.  The universe is small (one row per listed code), is de-duplicated
before the join, and its size is checked before it is broadcast.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.functions.json_fields import is_sole_object, sole_object
from tickbars.functions.keys import code_of_key, part_count, series_key


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct catalog keys exactly as stored; ``info`` is not read."""
    return catalog.select("key").distinct()


def universe(catalog: DataFrame) -> DataFrame:
    """Distinct instrument codes yielded by the catalog keys (``code``)."""
    return (
        catalog.select(code_of_key("key").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Keys that yield no code, with the number of parts they split into."""
    return (
        catalog.select("key", part_count("key").alias("parts"), code_of_key("key").alias("_c"))
        .where(F.col("_c").isNull())
        .select("key", "parts")
        .distinct()
    )


def venue_code_conflicts(catalog: DataFrame) -> DataFrame:
    """Codes yielded by more than one catalog key, with those keys sorted."""
    keyed = catalog.select("key", code_of_key("key").alias("code")).where(F.col("code").isNotNull()).distinct()
    return (
        keyed.groupBy("code")
        .agg(F.count("key").alias("keys"), F.sort_array(F.collect_list("key")).alias("key_list"))
        .where(F.col("keys") > 1)
    )


def subscribe(decoded: DataFrame, codes: DataFrame, key_col: str = "routing_key") -> DataFrame:
    """Rows whose routing key equals a listed code (left semi join); ``codes`` holds them in column ``code``."""
    right = codes.select(F.col("code").alias("_listed"))
    return decoded.join(right, decoded[key_col] == right["_listed"], "left_semi")


def unsubscribed(decoded: DataFrame, codes: DataFrame, key_col: str = "routing_key") -> DataFrame:
    """Rows whose routing key equals no listed code (left anti join)."""
    right = codes.select(F.col("code").alias("_listed"))
    return decoded.join(right, decoded[key_col] == right["_listed"], "left_anti")


def instrument_keys(ticks: DataFrame) -> DataFrame:
    """Distinct (exchange, code) series with their catalog-style key and tick count."""
    return ticks.groupBy("exchange", "code").agg(F.count(F.lit(1)).alias("ticks")).select(
        "exchange", "code", series_key("exchange", "code").alias("series_key"), "ticks"
    )


def _fold_text(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower().replace("_", "")


@F.pandas_udf(T.StringType())
def _fold_codes(codes: pd.Series) -> pd.Series:
    return codes.map(_fold_text)


def folded_code(code: Column) -> Column:
    """A code after NFKC normalisation, trimming, lower-casing and removing every ``_``.

    NFKC has no Spark built-in, so this is an Arrow-batched Python step; it is
    applied to distinct codes only, never per tick.
    """
    return _fold_codes(code)


def symbol_anomalies(ticks: DataFrame, codes: DataFrame) -> DataFrame:
    """Tick codes that miss the universe only by case, width, spaces or ``_``."""
    per_code = ticks.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("ticks"))
    listed = codes.select(F.col("code").alias("listed_code"))
    unlisted = per_code.join(listed, per_code["code"] == listed["listed_code"], "left_anti")
    folded = unlisted.withColumn("_f", folded_code(F.col("code")))
    return folded.join(listed, folded["_f"] == listed["listed_code"], "inner").select("code", "listed_code", "ticks")


def catalog_info(catalog: DataFrame) -> DataFrame:
    """Typed instrument descriptors per catalog key (nulls where not valid)."""
    schema = T.StructType(
        [T.StructField(n, T.VariantType()) for n in
         ("name", "venue", "product", "multiplier", "price_tick", "expire_date", "status")]
    )
    parsed = sole_object(F.col("info"), schema)
    m = F.get(parsed, F.lit(0))
    obj = is_sole_object(F.col("info"), parsed)

    def typed(name: str, kinds: str, cast: str) -> Column:
        v = m[name]
        kind = F.schema_of_variant(v)
        return F.when(obj & v.isNotNull() & kind.rlike(kinds), F.try_variant_get(v, "$", cast))

    def text(name: str) -> Column:
        return typed(name, "^STRING$", "string")

    expire = text("expire_date")
    expire_date = F.when(
        expire.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), expire.try_cast("date")
    )
    return catalog.select(
        "key",
        text("name").alias("name"),
        text("venue").alias("venue"),
        text("product").alias("product"),
        typed("multiplier", "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\([0-9]+,0\\))$", "int").alias("multiplier"),
        typed("price_tick", "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$", "double").alias("price_tick"),
        expire_date.alias("expire_date"),
        text("status").alias("status"),
    )


# Reference SQL (DuckDB, tables registered under their own names) stating
# what the catalog queries return; the tests compare the Spark plans with it.

CATALOG_KEYS_SQL = "SELECT DISTINCT key FROM instrument_catalog"

_SPLIT_KEYS_SQL = """
    SELECT key,
           regexp_replace(key, '_+$', '') AS stripped,
           string_split(regexp_replace(key, '_+$', ''), '_') AS parts
    FROM instrument_catalog
"""

UNIVERSE_SQL = f"""
SELECT DISTINCT parts[2] AS code
FROM ({_SPLIT_KEYS_SQL}) AS k
WHERE stripped <> '' AND len(parts) = 2
"""

CATALOG_REJECTS_SQL = f"""
SELECT DISTINCT key, CAST(CASE WHEN stripped = '' THEN 0 ELSE len(parts) END AS INTEGER) AS parts
FROM ({_SPLIT_KEYS_SQL}) AS k
WHERE NOT (stripped <> '' AND len(parts) = 2)
"""

VENUE_CODE_CONFLICTS_SQL = f"""
SELECT parts[2] AS code, count(DISTINCT key) AS keys, list_sort(list(DISTINCT key)) AS key_list
FROM ({_SPLIT_KEYS_SQL}) AS k
WHERE stripped <> '' AND len(parts) = 2
GROUP BY parts[2]
HAVING count(DISTINCT key) > 1
"""
