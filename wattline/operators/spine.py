"""Regular time axes ("spines")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS_PER_BLOCK = 96


def spine_between(bounds: DataFrame, lo: str, hi: str, step_seconds: int = 900,
                  keys: Sequence[str] = (), out: str = "timestamp_15min",
                  slots_per_block: int = SLOTS_PER_BLOCK) -> DataFrame:
    """One row per ``lo + k * step`` up to ``hi`` inclusive, for each row of ``bounds``.

    Rows with a NULL bound or with ``lo > hi`` give nothing.  The range is
    generated in two levels, blocks of ``slots_per_block`` slots and then slots,
    with a repartition in between, so no single task or array holds a long range.
    """
    keys = list(keys)
    lo_s, hi_s = F.unix_seconds(F.col(lo)), F.unix_seconds(F.col(hi))
    ranged = (bounds
              .where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
              .select(*keys, lo_s.alias("_lo"),
                      F.floor((hi_s - lo_s) / step_seconds).alias("_last")))
    blocks = (ranged
              .select(*keys, "_lo", "_last",
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor(F.col("_last") / slots_per_block))).alias("_block"))
              .repartition(*keys, "_block"))
    first = F.col("_block") * slots_per_block
    last = F.least(F.col("_last"), first + (slots_per_block - 1))
    slots = blocks.select(*keys, "_lo", F.explode(F.sequence(first, last)).alias("_k"))
    return slots.select(*keys, F.timestamp_seconds(F.col("_lo") + F.col("_k") * step_seconds).alias(out))


def time_spine(df: DataFrame, time_col: str, keys: Sequence[str] = (), step_seconds: int = 900,
               out: str = "timestamp_15min") -> DataFrame:
    """Slots from each key's least to greatest ``time_col``, both included.

    Gaps and repeats inside the range make no difference; keys without a
    non-NULL time give no rows.
    """
    keys = list(keys)
    bounds = (df.where(F.col(time_col).isNotNull())
              .groupBy(*keys)
              .agg(F.min(time_col).alias("_min"), F.max(time_col).alias("_max")))
    return spine_between(bounds, "_min", "_max", step_seconds, keys, out)


def cross_source_spine(start_source: DataFrame, start_col: str, end_source: DataFrame,
                       end_col: str, step_seconds: int = 900,
                       out: str = "timestamp_15min") -> DataFrame:
    """Slots from the least ``start_col`` of one table to the greatest ``end_col`` of another.

    No rows when either bound is missing or the start lies after the end.
    """
    lo = start_source.agg(F.min(start_col).alias("_min"))
    hi = end_source.agg(F.max(end_col).alias("_max"))
    return spine_between(lo.crossJoin(hi), "_min", "_max", step_seconds, (), out)
