"""Staging: rename raw columns and round measures to exact one-decimal values.

Staged energy rows keep every raw row (repeats and NULL starts included); the
key becomes ``timestamp_15min``.  Staged weather rows keep ``location_id`` and
``city`` and use the measure names of :data:`wattline.plans.feeds.WEATHER_MEASURES`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import null_as_zero, round_half_up, round_to_whole
from wattline.plans.feeds import (
    CONSUMPTION, GENERATION, GENERATION_FORECAST, GENERATION_TOTALS, PRICES, EnergyFeed,
)
from wattline.sources.raw_tables import read_table


def stage_energy(raw: DataFrame, feed: EnergyFeed, null_as_zero_measures: bool = False) -> DataFrame:
    """``area``, ``timestamp_15min`` and each measure rounded to ``decimal(10,1)``."""
    measures = []
    for raw_col, name in zip(feed.raw_columns, feed.staged_names):
        value = F.col(raw_col)
        if null_as_zero_measures:
            value = null_as_zero(value)
        measures.append(round_half_up(value).alias(name))
    return raw.select("area", F.col("Datum_von").alias("timestamp_15min"), *measures)


def stage_consumption(raw: DataFrame) -> DataFrame:
    return stage_energy(raw, CONSUMPTION)


def stage_generation_forecast(raw: DataFrame) -> DataFrame:
    return stage_energy(raw, GENERATION_FORECAST)


def stage_prices(raw: DataFrame) -> DataFrame:
    return stage_energy(raw, PRICES)


def stage_generation(raw: DataFrame) -> DataFrame:
    """Sources with NULL as 0, plus wind, fossil, renewable and total sums.

    Totals add the unrounded values left to right and round once, so offshore and
    onshore of 0.04 each stage as 0.0 but total wind as 0.1.
    """
    unrounded = {name: null_as_zero(F.col(raw_col))
                 for raw_col, name in zip(GENERATION.raw_columns, GENERATION.staged_names)}
    totals = []
    for total_name, parts in GENERATION_TOTALS:
        total = unrounded[parts[0]]
        for p in parts[1:]:
            total = total + unrounded[p]
        totals.append(round_half_up(total).alias(total_name))
    return raw.select(
        "area", F.col("Datum_von").alias("timestamp_15min"),
        *[round_half_up(v).alias(n) for n, v in unrounded.items()],
        *totals,
    )


def stage_weather_actual(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Hourly actuals: one-decimal measures, whole-number direction, ``solar_radiation``.

    Columns named in ``keep`` pass through unchanged after the measures.
    """
    def r(c):
        return round_half_up(F.col(c).cast("double"))

    return raw.select(
        "location_id", "city", F.col("date").alias("timestamp_hourly"),
        r("temperature_2m").alias("temperature_2m"),
        r("wind_speed_100m").alias("wind_speed_100m"),
        round_to_whole(F.col("wind_direction_100m")).alias("wind_direction_100m"),
        r("snowfall").alias("snowfall"),
        r("precipitation").alias("precipitation"),
        r("shortwave_radiation").alias("solar_radiation"),
        r("direct_radiation").alias("direct_radiation"),
        r("diffuse_radiation").alias("diffuse_radiation"),
        *keep,
    )


WIND_SPEED_80_TO_100 = 1.05


def stage_weather_forecast(raw: DataFrame) -> DataFrame:
    """15-minute forecasts: 80 m wind lifted to 100 m (x 1.05), direction rounded twice."""
    def r(c):
        return round_half_up(F.col(c).cast("double"))

    direction = F.round(F.round(F.col("wind_direction_80m").cast("double"), 1), 0).cast("bigint")
    return raw.select(
        "location_id", "city", F.col("date").alias("timestamp_15min"),
        r("temperature_2m").alias("temperature_2m"),
        round_half_up(F.col("wind_speed_80m").cast("double") * F.lit(WIND_SPEED_80_TO_100))
        .alias("wind_speed_100m"),
        direction.alias("wind_direction_100m"),
        r("snowfall").alias("snowfall"),
        r("precipitation").alias("precipitation"),
        r("shortwave_radiation").alias("solar_radiation"),
        r("direct_radiation").alias("direct_radiation"),
        r("diffuse_radiation").alias("diffuse_radiation"),
    )


# Jobs over a folder of tables ---------------------------------------------------------

def staged_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of every raw consumption row."""
    return stage_consumption(read_table(spark, tables_dir, CONSUMPTION.table))


def staged_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged generation rows with the four totals."""
    return stage_generation(read_table(spark, tables_dir, GENERATION.table))


def staged_generation_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged day-ahead generation forecast rows."""
    return stage_generation_forecast(read_table(spark, tables_dir, GENERATION_FORECAST.table))


def staged_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hourly zone prices."""
    return stage_prices(read_table(spark, tables_dir, PRICES.table))


def staged_weather_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hourly actual weather rows."""
    return stage_weather_actual(read_table(spark, tables_dir, "historical_weather"))


def staged_weather_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged 15-minute forecast weather rows."""
    return stage_weather_forecast(read_table(spark, tables_dir, "forecasted_weather"))



# Reference SQL (DuckDB) for the staged energy feeds.
def staged_feed_sql(feed: EnergyFeed, source: str, keep: str = "area, Datum_von AS timestamp_15min") -> str:
    """Staged columns of ``feed`` over the rows of ``source`` (a table or subquery)."""
    from wattline.plans.reference_sql import round_text
    if feed is GENERATION:
        raw = dict(zip(GENERATION.staged_names, GENERATION.raw_columns))
        parts = [f"{round_text(f'coalesce({raw[n]}, 0)')} AS {n}" for n in GENERATION.staged_names]
        parts += [round_text(" + ".join(f"coalesce({raw[p]}, 0)" for p in members)) + f" AS {name}"
                  for name, members in GENERATION_TOTALS]
    else:
        parts = [f"{round_text(r)} AS {n}" for r, n in zip(feed.raw_columns, feed.staged_names)]
    return f"SELECT {keep}, {', '.join(parts)} FROM {source}"


STAGED_CONSUMPTION_SQL = staged_feed_sql(CONSUMPTION, "actual_consumption")
STAGED_PRICES_SQL = staged_feed_sql(PRICES, "market_prices_whole_sale")
STAGED_GENERATION_SQL = staged_feed_sql(GENERATION, "actual_energy_generation")
STAGED_GENERATION_FORECAST_SQL = staged_feed_sql(GENERATION_FORECAST,
                                                 "forecasted_energy_generation_day_ahead")
