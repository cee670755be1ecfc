"""The wide fact table: every input aligned on one 15-minute UTC axis for one area.

Axis: from the area's first consumption start to the last actual-weather hour.
Each energy feed is reduced to its latest load per slot and staged; the two
weather tables are the 15-minute pivots.  Every input joins the axis on
``timestamp_15min`` with a left join, so missing slots stay NULL and the table
has exactly one row per slot.  All inputs share the join key, so the axis is
shuffled at most once and small inputs are broadcast by adaptive execution.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import utc_date
from wattline.operators.dedupe import latest_per_key
from wattline.operators.spine import cross_source_spine
from wattline.operators.tables import write_partitioned
from wattline.plans import weather
from wattline.plans.feeds import (
    CONSUMPTION, GENERATION, GENERATION_FORECAST, MAIN_AREA, PRICES, WEATHER_ACTUAL_PREFIX,
    WEATHER_FORECAST_PREFIX, EnergyFeed,
)
from wattline.plans.staging import (
    stage_consumption, stage_generation, stage_generation_forecast, stage_prices,
)
from wattline.session import materialize
from wattline.sources.raw_tables import read_table

KEY = "timestamp_15min"


def prefix_columns(df: DataFrame, prefix: str, keep: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Rename every column except ``keep`` to ``<prefix><name>``."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def latest_raw(raw: DataFrame, feed: EnergyFeed) -> DataFrame:
    """One raw row per (area, interval start): the latest load, NULL starts dropped."""
    return latest_per_key(raw, ["area", "Datum_von"], ["loaded_at", *feed.raw_columns])


STAGERS = (
    (CONSUMPTION, stage_consumption),
    (GENERATION, stage_generation),
    (GENERATION_FORECAST, stage_generation_forecast),
    (PRICES, stage_prices),
)


def align_on_spine(spine: DataFrame, inputs: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join each input onto the spine by ``key``."""
    out = spine
    for df in inputs:
        out = out.join(df, on=key, how="left")
    return out


ENERGY_PARTS = tuple(f.table for f, _ in STAGERS)
WEATHER_PARTS = ("weather_actual", "weather_forecast")
ALL_PARTS = ENERGY_PARTS + WEATHER_PARTS


def time_axis(raw: dict[str, DataFrame], area: str = MAIN_AREA) -> DataFrame:
    """Every slot of the wide table: from the area's first consumption start to the last actual-weather hour."""
    consumption = raw[CONSUMPTION.table].where(F.col("area") == F.lit(area))
    return cross_source_spine(consumption, "Datum_von", raw["historical_weather"], "date")


def wide_table_from(raw: dict[str, DataFrame], area: str = MAIN_AREA,
                    weather_actual: DataFrame | None = None,
                    weather_forecast: DataFrame | None = None,
                    parts: tuple[str, ...] = ALL_PARTS, spine: DataFrame | None = None) -> DataFrame:
    """The wide table from raw tables given by logical name (see :func:`wide_table`).

    ``spine`` replaces the table's own time axis by some of its slots.

    ``parts`` limits the joined inputs to those a consumer reads.  Every input
    holds one row per slot, so leaving one out removes its columns but never
    changes the rows; the weather pivots, the costliest inputs, are then not
    computed at all for reports that only read energy columns.
    """
    hourly = raw["historical_weather"]
    if spine is None:
        spine = time_axis(raw, area)
    inputs = []
    for feed, stager in STAGERS:
        if feed.table not in parts:
            continue
        feed_rows = raw[feed.table].where(F.col("area") == F.lit(area))
        staged = stager(latest_raw(feed_rows, feed)).drop("area")
        inputs.append(prefix_columns(staged, feed.wide_prefix))
    if "weather_actual" in parts:
        if weather_actual is None:
            weather_actual = weather.weather_actual_15min(hourly)
        inputs.append(prefix_columns(weather_actual, WEATHER_ACTUAL_PREFIX))
    if "weather_forecast" in parts:
        if weather_forecast is None:
            weather_forecast = weather.weather_forecast_15min(raw["forecasted_weather"])
        inputs.append(prefix_columns(weather_forecast, WEATHER_FORECAST_PREFIX))
    return align_on_spine(spine, inputs)


WIDE_INPUTS = tuple(f.table for f, _ in STAGERS) + ("historical_weather", "forecasted_weather")


def wide_table(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA,
               weather_actual: DataFrame | None = None,
               weather_forecast: DataFrame | None = None,
               parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """139 columns: the slot, 42 energy and price columns, 48 + 48 weather columns."""
    raw = {name: read_table(spark, tables_dir, name) for name in WIDE_INPUTS}
    return wide_table_from(raw, area, weather_actual, weather_forecast, parts)


WIDE_PARTITION = "slot_date"


def write_wide_table(df: DataFrame, path: str) -> None:
    """Store the wide table partitioned by UTC day and sorted by slot."""
    write_partitioned(df.withColumn(WIDE_PARTITION, utc_date(F.col(KEY))), path,
                      [WIDE_PARTITION], [KEY], spread="count")


def read_wide_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(WIDE_PARTITION)


# Refresh after a load ------------------------------------------------------------------------

def touched_slots(raw: dict[str, DataFrame], new: dict[str, DataFrame], stored: DataFrame,
                  area: str = MAIN_AREA) -> DataFrame:
    """Slots of the time axis whose row the newly loaded rows may change, and those that ``stored`` lacks.

    A late row touches its own slots however old they are; a late weather row also the hour before it.
    """
    held = stored.select(KEY)
    held_until = held.agg(F.unix_seconds(F.max(KEY))).first()[0]
    axis = materialize(time_axis(raw, area))
    energy = [new[f.table].where(F.col("area") == F.lit(area)).select(F.col("Datum_von").alias(KEY)) for f, _ in STAGERS]
    slots = [*energy, new["forecasted_weather"].select(F.col("date").alias(KEY)),
             weather.touched_actual_slots(raw["historical_weather"], new["historical_weather"], held_until)]
    loaded = reduce(DataFrame.unionByName, slots).distinct()
    return materialize(axis.join(loaded, KEY, "left_semi").unionByName(axis.join(held, KEY, "left_anti")).distinct())


def changed_rows(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose rows differ: ``added``, ``removed`` or ``changed``, and in how many columns.

    NULL differs from a value and not from NULL.  For a key found on one side only, its columns with a value count.
    """
    columns = [c for c in after.columns if c != key]
    old, new = (df.select(F.col(key), F.struct(*columns).alias(side)) for df, side in ((before, "old"), (after, "new")))
    differs = [(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`"))).cast("long") for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, key, "full")
            .select(key, change.alias("change"), reduce(add, differs).alias("changed_columns"))
            .where("change <> 'changed' OR changed_columns > 0"))


def refresh_wide_table(spark: SparkSession, path: str, raw: dict[str, DataFrame], new: dict[str, DataFrame],
                       staging_root: str, area: str = MAIN_AREA, weather_actual: DataFrame | None = None,
                       weather_forecast: DataFrame | None = None) -> DataFrame:
    """Bring the table at ``path`` up to date with ``raw``, of which the rows ``new`` were loaded since.

    Only the touched slots are computed again, and only days with a slot that really changed are written.
    The 15-minute weather tables may be given.  Returns the changes (see :func:`changed_rows`); without new rows
    there are none, and nothing is written.
    """
    stored = spark.read.parquet(path)
    slots = touched_slots(raw, new, stored, area)
    of_slots = {f.table: raw[f.table].join(slots, F.col("Datum_von") == F.col(KEY), "left_semi") for f, _ in STAGERS}
    if weather_actual is None:
        weather_actual = weather.actual_rows_of(raw["historical_weather"], slots)
    if weather_forecast is None:
        weather_forecast = weather.forecast_rows_of(raw["forecasted_weather"], slots)
    rows = materialize(wide_table_from({**raw, **of_slots}, area, weather_actual, weather_forecast, spine=slots))
    # Slots that left the axis can only lie there if its first quarter hour has moved.
    gone = stored.select(KEY).join(time_axis(raw, area), KEY, "left_anti")
    before = stored.drop(WIDE_PARTITION).join(slots.unionByName(gone), KEY, "left_semi")
    changes = materialize(changed_rows(before, rows))
    days = [r[0] for r in changes.select(utc_date(F.col(KEY))).distinct().collect()]  # at most the days of the axis
    if days:
        kept = stored.where(F.col(WIDE_PARTITION).isin(days)).join(changes, KEY, "left_anti")
        fresh = rows.join(changes, KEY, "left_semi").withColumn(WIDE_PARTITION, utc_date(F.col(KEY)))
        staging = f"{staging_root.rstrip('/')}/wide-{uuid.uuid4().hex[:12]}"
        kept.unionByName(fresh).write.parquet(staging)
        write_partitioned(spark.read.parquet(staging), path, [WIDE_PARTITION], [KEY], spread="count")
    return changes


def energy_wide_table(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA,
                      parts: tuple[str, ...] = ENERGY_PARTS) -> DataFrame:
    """The wide table's rows with the columns of the listed energy feeds only."""
    return wide_table(spark, tables_dir, area, parts=parts)
