"""Operations on the bar store: de-duplication, validation, audit, merge, roll-up.

The store holds bar documents written by earlier runs, one per insert, so a
replayed bar appears several times.  Keys are compared as stored: the label
is text and nulls equal each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars import UTC8_OFFSET_MINUTES
from tickbars.functions.times import US_PER_MINUTE, wall_us
from tickbars.operators import bars as B
from tickbars.operators.delivery import NATURAL_KEY, TOPIC_PREFIX

LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MEASURES = ("open", "high", "low", "close", "volume", "amount")


def dedupe(store: DataFrame) -> DataFrame:
    """One document per natural key: the latest write (largest timestamp, then doc_id).

    A ``max_by`` keyed by the natural key, combined map-side, so a bar
    replayed many times never gathers its copies in one task.  Null
    timestamps rank below all others.
    """
    rank = F.struct(
        F.col("timestamp").isNotNull().alias("has_ts"),
        F.coalesce(F.col("timestamp"), F.lit(0)).alias("ts"),
        F.col("doc_id").alias("doc_id"),
    )
    doc = F.struct(*[F.col(c) for c in store.columns])
    keyed = store.groupBy(*[F.col(c).alias(f"_k_{c}") for c in NATURAL_KEY]).agg(F.max_by(doc, rank).alias("_d"))
    return keyed.select("_d.*")


def label_wall(label: Column | str) -> Column:
    """A stored ``yyyy-MM-dd HH:mm:ss`` label as ``TIMESTAMP_NTZ``; null when not a real time."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c.rlike(LABEL_PATTERN), c.try_cast("timestamp_ntz"))


def broken_rules(offset_minutes: int = UTC8_OFFSET_MINUTES) -> Column:
    """Names of the rules that a stored document breaks."""
    wall = label_wall("datetime")
    instant_min = (wall_us(wall) - F.lit(offset_minutes * US_PER_MINUTE)) / F.lit(US_PER_MINUTE)
    freq = F.col("frequence")
    aligned = (freq > 0) & (F.pmod(instant_min.cast("bigint"), freq.cast("bigint")) == 0) & (
        F.pmod(wall_us(wall), F.lit(US_PER_MINUTE)) == 0)
    rules = {
        "low_above_high": F.col("low") > F.col("high"),
        "open_out": (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")),
        "close_out": (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
        "negative_volume": F.col("volume") < 0,
        "missing_amount": F.col("amount").isNull(),
        "missing_timestamp": F.col("timestamp").isNull(),
        "bad_datetime": F.col("datetime").isNotNull() & wall.isNull(),
        "unaligned": (freq <= 0) | (wall.isNotNull() & freq.isNotNull() & ~aligned),
        "collection_mismatch": F.col("collection") != F.concat(F.lit(TOPIC_PREFIX), freq.cast("string")),
        "null_text": F.col("code").isNull() | F.col("exchange").isNull()
        | (F.col("code") == "null") | (F.col("exchange") == "null"),
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return F.array_compact(broken)


def check(store: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """One row per document and rule it breaks: ``doc_id, rule``."""
    return store.select("doc_id", F.explode(broken_rules(offset_minutes)).alias("rule"))


def with_broken_rules(store: DataFrame) -> DataFrame:
    """Documents with ``rules``: what keeps each out of the typed bar table, missing keys included."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in ("datetime", "frequence")]))
    return store.withColumn("rules", F.concat(broken_rules(), missing))


def typed_bars(docs: DataFrame) -> DataFrame:
    """Sound documents with the columns of built bars, the label as a wall clock."""
    return docs.withColumn("datetime", label_wall("datetime")).select(*B.BAR_COLUMNS)


def documents_as_state(docs: DataFrame, offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """Stored 5-minute documents as bar state for the cascade (close, volume, end)."""
    wall = label_wall("datetime")
    end_us = wall_us(wall) - F.lit(offset_minutes * US_PER_MINUTE)
    usable = docs.where((F.col("frequence") == 5) & F.col("close").isNotNull()
                        & F.col("volume").isNotNull() & wall.isNotNull())
    return usable.select(
        "exchange", "code", F.col("frequence"), end_us.alias("end_us"),
        F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), "close", "volume",
        F.lit(None).cast(B.AMOUNT_TYPE).alias("amount_dec"), F.lit(None).cast("double").alias("amount_dbl"),
        F.lit(1).cast("bigint").alias("amount_bad"),
        F.lit(None).cast("bigint").alias("open_seq"), F.lit(None).cast("bigint").alias("close_seq"),
    )


def cascade_from_store(store: DataFrame, lengths=B.CASCADE_LENGTHS,
                       offset_minutes: int = UTC8_OFFSET_MINUTES) -> DataFrame:
    """15/30/60-minute bars rolled up from the store's de-duplicated 5-minute documents."""
    state = B.cascade_state(documents_as_state(dedupe(store), offset_minutes), 5, lengths)
    return B.finish(state, 0, offset_minutes).drop("timestamp")


def _amount_agrees(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))


def audit(stored: DataFrame, rebuilt_docs: DataFrame) -> DataFrame:
    """Stored vs rebuilt measures per natural key present in both, with ``status``."""
    s = stored.select(*NATURAL_KEY, *[F.col(m).alias(f"{m}_stored") for m in MEASURES])
    r = rebuilt_docs.select(*[F.col(k).alias(f"_r_{k}") for k in NATURAL_KEY],
                            *[F.col(m).alias(f"{m}_rebuilt") for m in MEASURES])
    cond = reduce(lambda a, b: a & b, [s[k].eqNullSafe(r[f"_r_{k}"]) for k in NATURAL_KEY])
    joined = s.join(r, cond, "inner").drop(*[f"_r_{k}" for k in NATURAL_KEY])
    agree = [
        F.coalesce(F.col(f"{m}_stored") == F.col(f"{m}_rebuilt"), F.lit(False))
        for m in ("open", "high", "low", "close", "volume")
    ] + [F.coalesce(_amount_agrees(F.col("amount_stored"), F.col("amount_rebuilt")), F.lit(False))]
    status = F.when(reduce(lambda a, b: a & b, agree), F.lit("match")).otherwise(F.lit("mismatch"))
    cols = [*NATURAL_KEY]
    for m in MEASURES:
        cols += [f"{m}_stored", f"{m}_rebuilt"]
    return joined.select(*cols, status.alias("status"))


def merge(stored: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Stored documents with new bars replacing them by natural key, ``source`` new/stored."""
    cols = [*NATURAL_KEY, "open", "high", "low", "close", "volume", "amount", "timestamp"]
    new = new_docs.select(*cols, F.lit("new").alias("source"))
    old = stored.select(*cols, F.lit("stored").alias("source"))
    keys = new.select(*[F.col(k).alias(f"_n_{k}") for k in NATURAL_KEY])
    cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(keys[f"_n_{k}"]) for k in NATURAL_KEY])
    kept = old.join(keys, cond, "left_anti")
    return new.unionByName(kept)




# Reference SQL (DuckDB) for the de-duplicated store: latest write per natural key.
DEDUPE_SQL = """
SELECT doc_id, collection, datetime, timestamp, code, exchange, open, high, low, close, amount, volume, frequence
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY exchange, code, frequence, datetime
        ORDER BY timestamp DESC NULLS LAST, doc_id DESC) AS rn
    FROM bar_store
) AS ranked
WHERE rn = 1
"""
