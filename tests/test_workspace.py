"""Tables written between the steps of a job."""

from pyspark.sql import functions as F

from tickbars.plans.workspace import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.agg(F.sum("count")).first()[0] == 10_000
