"""Pivot long rows into one column per (measure, listed value)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_listed(df: DataFrame, key: str, by: str, values: Sequence[tuple[str, str]],
                 measures: Sequence[str], agg=F.max) -> DataFrame:
    """One row per ``key``; column ``<measure>_<slug>`` aggregates rows whose ``by`` equals the value.

    ``values`` lists (value, slug) pairs and fixes both the columns and their
    order, so no distinct scan is needed.  Values are matched exactly; rows of
    unlisted values produce no column but their keys still give a row.  The
    conditional aggregation runs as one hash aggregate with a map-side partial
    step, so a busy key is reduced before the shuffle.
    """
    aggs = [agg(F.when(F.col(by) == F.lit(value), F.col(m))).alias(f"{m}_{slug}")
            for m in measures for value, slug in values]
    return df.groupBy(key).agg(*aggs)
