"""Unbroken stretches of regular series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import add_seconds
from wattline.operators.resample import BLOCK, DEFAULT_BLOCK_SECONDS, time_block


def episodes(df: DataFrame, keys: Sequence[str], time_col: str, step_seconds: int,
             block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Maximal runs of slots ``step_seconds`` apart: ``keys``, ``first``, ``last`` and the number of ``slots``.

    ``time_col`` must be unique within a key.  Runs are found per key and time block, so that a long series spreads
    over many tasks; those that touch at a block's edge are then joined, on one row per run.
    """
    def numbered(rows: DataFrame, by: list[str], begin: str, end: str) -> DataFrame:
        in_order = Window.partitionBy(*by).orderBy(begin)
        follows = F.col(begin) == add_seconds(F.lag(end).over(in_order), step_seconds)
        begins = rows.withColumn("_begins", F.when(follows, 0).otherwise(1))
        return begins.withColumn("_run", F.sum("_begins").over(in_order))

    keys = list(keys)
    rows = df.select(*keys, F.col(time_col).alias("_t")).withColumn(BLOCK, time_block(F.col("_t"), block_seconds))
    parts = (numbered(rows, [*keys, BLOCK], "_t", "_t").groupBy(*keys, BLOCK, "_run")
             .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")).drop("_run"))
    whole = (numbered(parts, keys, "_first", "_last").groupBy(*keys, "_run")
             .agg(F.min("_first").alias("first"), F.max("_last").alias("last")))
    slots = (F.unix_seconds("last") - F.unix_seconds("first")) / step_seconds + 1
    return whole.select(*keys, "first", "last", slots.cast("long").alias("slots"))
