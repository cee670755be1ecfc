"""Stored steps leave nothing behind but their rows."""

import time

from pyspark.sql import functions as F

from wattline.session import SHUFFLE_CLEANUP_CONF, materialize


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
    return {b for b in blocks.split() if b.startswith("shuffle_")}


def test_a_stored_step_frees_its_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP_CONF)
    found = materialize(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):  # Spark deletes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and found.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == setting
