"""Key checks: each returns the offending rows or keys, so an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_keys(df: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``key`` is NULL (repeats give repeated rows)."""
    return df.where(F.col(key).isNull()).select(*keep)


def repeated_keys(df: DataFrame, keys: Sequence[str], non_null: Sequence[str] = ()) -> DataFrame:
    """Keys that occur in more than one row, with ``n`` rows each.

    Columns in ``non_null`` must be set for a row to count.  The count is one
    hash aggregate with a map-side partial step, so a hot key is pre-counted in
    every task before the shuffle.
    """
    rows = df
    for c in non_null:
        rows = rows.where(F.col(c).isNotNull())
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))
