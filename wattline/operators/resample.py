"""Next-row lookups and linear resampling of keyed series.

A series is partitioned by its key *and* a time block, so one busy key spreads
over many tasks.  The last row of a block takes its "next" values from the first
row of the key's next non-empty block, which is found on a small per-block
table.  Gaps of any length are therefore handled exactly, with no fixed overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import add_seconds

DEFAULT_BLOCK_SECONDS = 7 * 86400
BLOCK = "_block"


def time_block(order: Column, block_seconds: int = DEFAULT_BLOCK_SECONDS) -> Column:
    """Number of the fixed-length time block holding a timestamp."""
    return F.floor(F.unix_seconds(order) / block_seconds)


def block_partitioned(df: DataFrame, key: Sequence[str], time_col: str,
                      block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add the time block of ``time_col`` and hash-partition by (key, block).

    Work that groups by a finer key (such as keeping the latest row per point
    and hour, grouped by point, hour and block) and the next-row lookup then share
    this one shuffle instead of each shuffling the whole series.
    """
    return df.withColumn(BLOCK, time_block(F.col(time_col), block_seconds)).repartition(*key, BLOCK)


def lead_columns(df: DataFrame, columns: Sequence[str], key: Sequence[str] | str, order: str,
                 prefix: str = "next_", block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the key's following row, however far away.

    ``order`` must be a timestamp and unique within a key.  The key's last row
    gets NULLs.  A ``_block`` column already present must hold the block of
    ``order`` for ``block_seconds``.  Adds a helper column ``_has_next`` (true when a following row
    exists) that callers may use or drop.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = list(columns)
    # a block column set upstream (see block_partitioned) is reused with its partitioning
    rows = df if BLOCK in df.columns else df.withColumn(BLOCK, time_block(F.col(order), block_seconds))

    in_block = Window.partitionBy(*keys, "_block").orderBy(order)
    leads = [F.lead(c).over(in_block).alias(f"_lead_{c}") for c in columns]
    rows = rows.select("*", F.lead(order).over(in_block).alias("_lead_t"),
                       F.lag(order).over(in_block).isNull().alias("_is_first"), *leads)

    # one row per non-empty block: its first row, taken from the same window output
    firsts = rows.where("_is_first").select(
        *keys, "_block", F.struct(F.col(order).alias("t"), *[F.col(c) for c in columns]).alias("_first"))
    by_block = Window.partitionBy(*keys).orderBy("_block")
    following = firsts.select(*keys, "_block",
                              F.lead("_first").over(by_block).alias("_next_first"))

    joined = rows.join(following, on=[*keys, "_block"], how="left")
    has_lead = F.col("_lead_t").isNotNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(has_lead, F.col(f"_lead_{c}")).otherwise(F.col(f"_next_first.{c}"))
          .alias(f"{prefix}{c}") for c in columns],
        (has_lead | F.col("_next_first").isNotNull()).alias("_has_next"),
    )
    return out


def linear_step(value: Column, next_value: Column, minute: Column | int, to_type: str = "decimal(10,1)") -> Column:
    """``round(v + (w - v) * minute / 60)`` to one decimal, with ``w = v`` when the next value is missing.

    The measures carry one decimal.  Counted in tenths they are whole numbers, which doubles hold exactly, as they do
    the halves that round away from zero.  Dividing decimals gives the same at several times the cost.
    """
    tenths = lambda x: F.rint(x.cast("decimal(12,1)").cast("double") * 10)
    m = minute if isinstance(minute, Column) else F.lit(minute)
    v = tenths(value)
    stepped = v + (F.coalesce(tenths(next_value), v) - v) * m / 60
    rounded = F.signum(stepped) * F.floor(F.abs(stepped) + 0.5)
    return (rounded.cast("long").cast("decimal(12,0)") * F.lit(Decimal("0.1"))).cast(to_type)


def interpolate_linear(df: DataFrame, columns: Sequence[str], key: Sequence[str] | str,
                       order: str, out: str = "timestamp_15min",
                       step_minutes: int = 15, period_minutes: int = 60,
                       keep_columns: Sequence[str] = (),
                       block_seconds: int = DEFAULT_BLOCK_SECONDS,
                       table_last: DataFrame | None = None) -> DataFrame:
    """Resample each key's series from ``period_minutes`` to ``step_minutes`` slots.

    Every row at ``t`` gives slots ``t + m`` for m = 0, step, ... < period, each
    measure moving in a straight line toward the key's next row (however far
    away).  A missing next row or value holds the value flat; a NULL value stays
    NULL.  Slots after the greatest ``order`` of the whole input are dropped, so
    the last hour of the table yields only its first slot.  ``table_last`` may
    supply that greatest time as a one-row, one-column DataFrame computed from
    a cheaper source (for example straight from the raw scan).
    """
    keys = [key] if isinstance(key, str) else list(key)
    led = lead_columns(df, columns, keys, order, prefix="_next_", block_seconds=block_seconds)
    last = (table_last.toDF("_table_last") if table_last is not None
            else df.agg(F.max(order).alias("_table_last")))
    minutes = F.array(*[F.lit(m) for m in range(0, period_minutes, step_minutes)])
    slots = (led.crossJoin(F.broadcast(last))
             .select("*", F.explode(minutes).alias("_minute"))
             .withColumn(out, add_seconds(F.col(order), F.col("_minute") * 60))
             .where(F.col(out) <= F.col("_table_last")))
    return slots.select(
        *keys, *keep_columns, out,
        *[linear_step(F.col(c), F.col(f"_next_{c}"), F.col("_minute")).alias(c) for c in columns],
    )
