"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   drop_null_keys: bool = True) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` compared left to right, NULL lowest.

    ``order`` usually starts with the load time, followed by the measures in
    column order so that ties between revised deliveries resolve the same way on
    every run.  Columns in neither list break remaining ties.  Exact repeats
    collapse to one row.  The result keeps the input's column order.

    The pick is one aggregate of a struct per key, so rows repeated inside a
    partition are merged before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    source = df
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        source = source.where(cond)
    picked = source.groupBy(*keys).agg(F.max(F.struct(*ranked)).alias("_pick"))
    return picked.select(*[F.col(k) if k in keys else F.col(f"_pick.{k}").alias(k)
                           for k in df.columns])
