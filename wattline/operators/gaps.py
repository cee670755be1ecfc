"""Missing slots of regular series, counted without materialising the gaps."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_slots(df: DataFrame, keys: Sequence[str], time_col: str, step_seconds: int) -> DataFrame:
    """Per key: first and last start, expected, present and missing slots, and gap runs.

    Present slots are distinct starts on the grid ``first + k * step``.  Each one
    stands for itself and names its successor; a named slot that no row stands
    for begins a gap run.  Both facts meet in one aggregate by slot, which spreads
    evenly over tasks even when one key holds most rows.  Rows whose keys are NULL
    form a group of their own.
    """
    t = F.unix_seconds(F.col(time_col))
    starts = df.where(F.col(time_col).isNotNull()).select(*keys, t.alias("_t"))
    bounds = (starts.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys])
              .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    group = [*keys, "_first", "_last"]
    here = F.struct(F.col("_t").alias("t"), F.lit(True).alias("present"))
    successor = F.struct((F.col("_t") + step_seconds).alias("t"), F.lit(False).alias("present"))
    slots = (starts.join(bounds, same_key)
             .where(F.pmod(F.col("_t") - F.col("_first"), F.lit(step_seconds)) == 0)
             .select(*group, F.inline(F.array(here, successor)))
             .where(F.col("t") <= F.col("_last"))
             .groupBy(*group, "t").agg(F.max("present").alias("present")))
    expected = F.floor((F.col("_last") - F.col("_first")) / step_seconds) + 1
    return (slots.groupBy(*group)
            .agg(F.count_if("present").alias("present"), F.count_if(~F.col("present")).alias("gap_runs"))
            .select(*keys,
                    F.timestamp_seconds("_first").alias("first_start"),
                    F.timestamp_seconds("_last").alias("last_start"),
                    expected.cast("long").alias("expected"),
                    "present",
                    (expected - F.col("present")).cast("long").alias("missing"),
                    "gap_runs"))
