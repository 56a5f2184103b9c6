"""Where jobs keep their tables, staging folders and stream checkpoints.

The shared folder is the session's ``spark.checkpoint.dir`` (a cluster
setting that names storage every executor can reach).  Only when the
session has none and runs on one machine is a private temporary folder
created and registered as the checkpoint directory; a cluster needs the setting.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickbars.sources.storage import delete_own

#: Where each table that ``stored`` wrote in this run lies.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Session setting: whether the shuffle files of a query go when it ends, instead of whenever the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tickbars-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), "tickbars", f"{name}-{int(time.time())}-{uuid.uuid4().hex[:8]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: later stages neither recompute ``df`` nor depend on the
    executors that made it.  So the shuffle files of the write are deleted with its
    end, and a job of many steps needs disk for one step at a time.
    """
    path = run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned; whatever reads them must have run."""
    for table in tables:
        delete_own(table.sparkSession, _WRITTEN.pop(table))


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a stored table that lasts as long as the block."""
    table = stored(df, name)
    try:
        yield table
    finally:
        discard(table)


def job_clock_ms() -> int:
    """Emission time fixed once per job run, so recomputed partitions agree."""
    return int(time.time() * 1000)
