"""Bars that every tick corrects, however late it comes, without state in the stream.

A micro-batch folds its ticks into bars and merges each with the newest version
stored so far, by the arrival positions of their first and last ticks.  The merged
bars are written as new versions under the batch's number.  Only the days that the
batch touches are read, so its cost does not grow with the history, and a repeated
batch overwrites its own versions and nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.times import label_of_end_us
from tickbars.operators import bars as B
from tickbars.operators.decode import decode_feed, ticks_of
from tickbars.plans.workspace import job_clock_ms, written_once
from tickbars.sources.storage import path_exists

KEY = (*B.SERIES, "frequence", "end_us")
VERSIONS_SCHEMA = (
    "exchange string, code string, frequence int, end_us bigint, open double, high double, low double, close double, volume bigint, "
    "amount_dec decimal(38,6), amount_dbl double, amount_bad bigint, open_seq bigint, close_seq bigint, timestamp bigint, day string, batch bigint")


def newest_versions(spark: SparkSession, path: str, days: Sequence[str] | None = None, before: int | None = None) -> DataFrame:
    """The newest version of each bar: of all days or some, and of all batches or those before one."""
    folders = [path] if days is None else [f for f in (os.path.join(path, f"day={d}") for d in days) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    versions = spark.read.schema(VERSIONS_SCHEMA).option("basePath", path).parquet(*folders)
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    values = [c for c in versions.columns if c not in KEY]
    return versions.groupBy(*KEY).agg(F.max_by(F.struct(*values), "batch").alias("_newest")).select(*KEY, "_newest.*")


def correcting_writer(path: str, lengths: Sequence[int] = B.BASE_LENGTHS) -> Callable[[DataFrame, int], None]:
    """Write new versions of all bars that a micro-batch of the raw feed touches."""

    def write(feed: DataFrame, batch_id: int) -> None:
        day = F.substring(label_of_end_us(F.col("end_us")).cast("string"), 1, 10).alias("day")
        with written_once(B.tick_state(ticks_of(decode_feed(feed)), lengths), "touched-bars") as touched:
            days = [r["day"] for r in touched.select(day).distinct().collect()]
            earlier = newest_versions(feed.sparkSession, path, days, before=batch_id)
            same = [earlier[k].eqNullSafe(touched[k]) for k in KEY]
            versions = touched.unionByName(earlier.join(touched, same, "left_semi").select(*touched.columns))
            bars = B.pick(B.rollup_state(versions, {n: (n,) for n in B.check_lengths(lengths)}))
            bars.select("*", F.lit(job_clock_ms()).alias("timestamp"), day, F.lit(batch_id).alias("batch")) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(path)

    return write


def corrected_bars(spark: SparkSession, path: str) -> DataFrame:
    """Every bar as its newest version has it."""
    return B.finish(newest_versions(spark, path), F.col("timestamp"))
