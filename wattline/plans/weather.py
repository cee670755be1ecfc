"""15-minute weather tables for the listed cities.

Actuals: keep the latest load per (point, hour), stage, interpolate each point
to quarter hours and pivot one column per measure and listed city.  Forecasts
are already quarter-hourly, so they are only deduplicated, staged and pivoted.
Both tables are stored partitioned by UTC day and can be refreshed
incrementally by recomputing a lookback window and upserting by slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import add_seconds, utc_date, utc_literal
from wattline.operators.gaps import missing_slots
from wattline.operators.dedupe import latest_per_key
from wattline.operators.pivot import pivot_listed
from wattline.operators.resample import BLOCK, block_partitioned, interpolate_linear, lead_columns
from wattline.operators.tables import upsert_partitions, write_partitioned
from wattline.plans.feeds import PIVOT_CITIES, WEATHER_MEASURES
from wattline.plans.staging import stage_weather_actual, stage_weather_forecast
from wattline.session import new_run_folder
from wattline.sources.raw_tables import read_table

HOURLY_RAW_MEASURES = ("temperature_2m", "wind_speed_100m", "wind_direction_100m", "snowfall",
                       "precipitation", "shortwave_radiation", "direct_radiation",
                       "diffuse_radiation")
FORECAST_RAW_MEASURES = ("temperature_2m", "wind_speed_80m", "wind_direction_80m", "snowfall",
                         "precipitation", "shortwave_radiation", "direct_radiation",
                         "diffuse_radiation")
DAY_PARTITION = "slot_date"
LOOKBACK_DAYS = 3


def latest_weather(raw: DataFrame, measures=HOURLY_RAW_MEASURES) -> DataFrame:
    """One raw row per (point, time): the latest load, then the greatest measures."""
    return latest_per_key(raw, ["location_id", "date"], ["loaded_at", *measures])


def staged_hourly_blocks(raw_hourly: DataFrame) -> DataFrame:
    """Latest staged hourly rows, with their time block, partitioned by (point, block).

    The latest-load pick groups by (point, hour, block), so it runs on the same
    partitioning as the next-row lookup: the hourly table is shuffled once.
    """
    blocked = block_partitioned(raw_hourly, ["location_id"], "date")
    latest = latest_per_key(blocked, ["location_id", "date", BLOCK], ["loaded_at", *HOURLY_RAW_MEASURES])
    return stage_weather_actual(latest, keep=(BLOCK,))


def weather_with_next(raw_hourly: DataFrame) -> DataFrame:
    """Staged hourly rows plus ``next_<measure>`` from each point's following row."""
    led = lead_columns(staged_hourly_blocks(raw_hourly), WEATHER_MEASURES, "location_id",
                       "timestamp_hourly")
    return led.drop("_has_next", BLOCK)


def interpolated_weather(raw_hourly: DataFrame) -> DataFrame:
    """Hourly actuals resampled to quarter hours per point (see :func:`interpolate_linear`)."""
    # the last hour comes straight from the scan, not from the shuffled rows
    last = raw_hourly.where(F.col("location_id").isNotNull()).agg(F.max("date"))
    return interpolate_linear(staged_hourly_blocks(raw_hourly), WEATHER_MEASURES, "location_id",
                              "timestamp_hourly", keep_columns=["city"], table_last=last)


def pivot_cities(rows: DataFrame) -> DataFrame:
    """One row per slot, a ``<measure>_<slug>`` column per measure and listed city (MAX)."""
    return pivot_listed(rows, "timestamp_15min", "city", PIVOT_CITIES, WEATHER_MEASURES)


def weather_actual_15min(raw_hourly: DataFrame) -> DataFrame:
    return pivot_cities(interpolated_weather(raw_hourly))


def weather_forecast_15min(raw_forecast: DataFrame) -> DataFrame:
    """Latest forecast per (point, slot), staged and pivoted with one shuffle.

    Partitioning the raw rows by slot satisfies both the latest-load pick (grouped
    by point and slot) and the pivot (grouped by slot), so the largest table is
    shuffled once and nothing is shuffled after the pick.
    """
    by_slot = raw_forecast.repartition("date")
    staged = stage_weather_forecast(latest_weather(by_slot, FORECAST_RAW_MEASURES))
    return pivot_cities(staged)


def write_weather_table(df: DataFrame, path: str) -> None:
    """Store a 15-minute table partitioned by UTC day, sorted by time."""
    write_partitioned(df.withColumn(DAY_PARTITION, utc_date(F.col("timestamp_15min"))),
                      path, [DAY_PARTITION], ["timestamp_15min"], spread="count")


def read_weather_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(DAY_PARTITION)


def refresh_weather_table(spark: SparkSession, path: str, raw: DataFrame, as_of: dt.datetime,
                          build, staging_root: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Recompute slots from rows dated on or after ``as_of - lookback`` and upsert them by slot.

    ``build`` turns raw rows into the 15-minute table (for actuals, the end of
    the table and each point's next row then come from the window alone).  Only
    day partitions holding a produced slot are rewritten; rerunning with the same
    ``as_of`` changes nothing.  Returns the table after the run.
    """
    # days of 24 hours, whatever the session's time zone does meanwhile
    since = F.timestamp_micros(F.unix_micros(utc_literal(as_of)) - lookback_days * 86_400_000_000)
    window_rows = raw.where(F.col("date") >= since)
    produced = build(window_rows).withColumn(DAY_PARTITION, utc_date(F.col("timestamp_15min")))
    upsert_partitions(spark, path, produced, ["timestamp_15min"], DAY_PARTITION, staging_root,
                      sort_cols=["timestamp_15min"], spread="count")
    return read_weather_table(spark, path)


# Slots that a load changes --------------------------------------------------------------

SLOT = "timestamp_15min"


def _quarters(hour: Column) -> Column:
    return F.explode(F.array(*[add_seconds(hour, 900 * k) for k in range(4)])).alias(SLOT)


def touched_actual_slots(raw_hourly: DataFrame, new: DataFrame, held_until: int | None) -> DataFrame:
    """Quarter hours of the actual weather that the rows ``new`` may change, wherever in time they lie.

    ``raw_hourly`` includes the new rows.  A row decides its own four quarter hours and those of the point's row
    before it, which now runs towards it.  ``held_until`` is the last slot of the table so far, in epoch seconds: the hour that begins
    there had only its first quarter while nothing followed.
    """
    of_new_points = raw_hourly.join(new.select("location_id").distinct(), "location_id", "left_semi")
    keys = (of_new_points.select("location_id", "date", F.lit(False).alias("new"))
            .unionByName(new.select("location_id", "date", F.lit(True).alias("new")))
            .groupBy("location_id", "date").agg(F.max("new").alias("new")))
    hours = lead_columns(keys, ["new"], "location_id", "date").where("new OR next_new").select("date")
    if held_until is not None:
        hours = hours.unionByName(new.sparkSession.range(1).select(F.timestamp_seconds(F.lit(held_until)).alias("date")))
    return hours.distinct().select(_quarters(F.col("date"))).distinct()


def actual_rows_of(raw_hourly: DataFrame, slots: DataFrame) -> DataFrame:
    """The 15-minute actual weather of the given slots only.

    Reads hourly rows from the first of these slots on, since a point's next row may be far away.
    """
    first = slots.agg(F.unix_seconds(F.min(SLOT))).first()[0]
    if first is None:
        return weather_actual_15min(raw_hourly.limit(0))
    rows = raw_hourly.where(F.col("date") > F.timestamp_seconds(F.lit(first - 3600)))
    return pivot_cities(interpolated_weather(rows).join(slots, SLOT, "left_semi"))


def forecast_rows_of(raw_forecast: DataFrame, slots: DataFrame) -> DataFrame:
    """The 15-minute forecast weather of the given slots only."""
    return weather_forecast_15min(raw_forecast.join(slots, F.col("date") == F.col(SLOT), "left_semi"))


def upsert_slots(spark: SparkSession, path: str, rows: DataFrame, staging_root: str) -> None:
    """Put 15-minute weather rows into the stored table; days without such a row stay as they are."""
    upsert_partitions(spark, path, rows.withColumn(DAY_PARTITION, utc_date(F.col(SLOT))), [SLOT], DAY_PARTITION,
                      staging_root, sort_cols=[SLOT], spread="count")


# Jobs over a folder of tables ---------------------------------------------------------

def lead_weather_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hourly actuals with the next row's measures per point."""
    return weather_with_next(read_table(spark, tables_dir, "historical_weather"))


def interpolate_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly actuals of every point resampled to 15 minutes."""
    return interpolated_weather(read_table(spark, tables_dir, "historical_weather"))


def pivot_weather_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated actuals pivoted to one row per slot."""
    return weather_actual_15min(read_table(spark, tables_dir, "historical_weather"))


def pivot_weather_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts pivoted to one row per slot."""
    return weather_forecast_15min(read_table(spark, tables_dir, "forecasted_weather"))


def build_weather_actual_15min(spark: SparkSession, tables_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """Full refresh of the 15-minute actual weather table; returns the stored table."""
    path = out_path or f"{new_run_folder(spark, 'weather-actual')}/weather_actual_15min"
    write_weather_table(pivot_weather_actual(spark, tables_dir), path)
    return read_weather_table(spark, path)


def build_weather_forecast_15min(spark: SparkSession, tables_dir: str,
                                 out_path: str | None = None) -> DataFrame:
    """Full refresh of the 15-minute forecast weather table; returns the stored table."""
    path = out_path or f"{new_run_folder(spark, 'weather-forecast')}/weather_forecast_15min"
    write_weather_table(pivot_weather_forecast(spark, tables_dir), path)
    return read_weather_table(spark, path)


# Reference SQL (DuckDB) -------------------------------------------------------------------

def _staged_weather_sql(table: str, time_name: str, forecast: bool, latest_only: bool = True) -> str:
    from wattline.plans.reference_sql import latest_rows, round_float, round_text
    raw_measures = FORECAST_RAW_MEASURES if forecast else HOURLY_RAW_MEASURES
    latest = (latest_rows(table, ["location_id", "date"], ["loaded_at", *raw_measures, "city"])
              if latest_only else table)
    speed = (round_text(f"CAST({raw_measures[1]} AS DOUBLE) * 1.05") if forecast
             else round_float(raw_measures[1]))
    direction_value = (f"round(CAST(CAST(CAST({raw_measures[2]} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 1)"
                       if forecast else f"CAST(CAST(CAST({raw_measures[2]} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20))")
    return (f"SELECT location_id, city, date AS {time_name}, "
            f"{round_float('temperature_2m')} AS temperature_2m, {speed} AS wind_speed_100m, "
            f"CAST(round({direction_value}, 0) AS BIGINT) AS wind_direction_100m, "
            f"{round_float('snowfall')} AS snowfall, {round_float('precipitation')} AS precipitation, "
            f"{round_float('shortwave_radiation')} AS solar_radiation, "
            f"{round_float('direct_radiation')} AS direct_radiation, "
            f"{round_float('diffuse_radiation')} AS diffuse_radiation FROM {latest}")


def _interpolated_sql(source: str = "historical_weather") -> str:
    from wattline.plans.reference_sql import tenths
    leads = ", ".join(f"lead({m}) OVER w AS next_{m}" for m in WEATHER_MEASURES)
    steps = []
    for m in WEATHER_MEASURES:
        v, w = tenths(m), tenths(f"coalesce(next_{m}, {m})")
        steps.append(f"CAST(CAST(CAST(round((4 * {v} + ({w} - {v}) * k) / 4.0) AS BIGINT) AS DECIMAL(18,0))"
                     f" * 0.1 AS DECIMAL(10,1)) AS {m}")
    return (f"WITH staged AS ({_staged_weather_sql(source, 'timestamp_hourly', False)}), "
            f"led AS (SELECT *, {leads} FROM staged WINDOW w AS (PARTITION BY location_id "
            f"ORDER BY timestamp_hourly)), "
            f"last AS (SELECT max(timestamp_hourly) AS t_max FROM staged) "
            f"SELECT location_id, city, timestamp_hourly + k * INTERVAL 15 MINUTE AS timestamp_15min, "
            f"{', '.join(steps)} FROM led, last, range(0, 4) r(k) "
            f"WHERE timestamp_hourly + k * INTERVAL 15 MINUTE <= t_max")


def _pivot_sql(rows_sql: str) -> str:
    columns = ", ".join(f"max(CASE WHEN city = '{city}' THEN {m} END) AS {m}_{slug}"
                        for m in WEATHER_MEASURES for city, slug in PIVOT_CITIES)
    return f"SELECT timestamp_15min, {columns} FROM ({rows_sql}) GROUP BY timestamp_15min"


INTERPOLATED_WEATHER_SQL = _interpolated_sql()
PIVOT_WEATHER_ACTUAL_SQL = _pivot_sql(INTERPOLATED_WEATHER_SQL)
PIVOT_WEATHER_FORECAST_SQL = _pivot_sql(_staged_weather_sql("forecasted_weather", "timestamp_15min", True))
STAGED_WEATHER_ACTUAL_SQL = _staged_weather_sql("historical_weather", "timestamp_hourly", False, False)
STAGED_WEATHER_FORECAST_SQL = _staged_weather_sql("forecasted_weather", "timestamp_15min", True, False)
LEAD_WEATHER_SQL = (
    f"SELECT *, {', '.join(f'lead({m}) OVER w AS next_{m}' for m in WEATHER_MEASURES)} "
    f"FROM ({_staged_weather_sql('historical_weather', 'timestamp_hourly', False)}) "
    "WINDOW w AS (PARTITION BY location_id ORDER BY timestamp_hourly)")


def _refresh_sql(before_source: str, window_source: str, build) -> str:
    return (f"WITH before AS ({build(before_source)}), produced AS ({build(window_source)}) "
            "SELECT * FROM before WHERE timestamp_15min NOT IN (SELECT timestamp_15min FROM produced) "
            "UNION ALL SELECT * FROM produced")


_AS_OF = "TIMESTAMPTZ '2024-10-22 00:00:00+00'"
REFRESH_WEATHER_ACTUAL_SQL = _refresh_sql(
    f"(SELECT * FROM historical_weather WHERE loaded_at < {_AS_OF})",
    f"(SELECT * FROM historical_weather WHERE date >= {_AS_OF} - INTERVAL 3 DAY)",
    lambda src: _pivot_sql(_interpolated_sql(src)))
REFRESH_WEATHER_FORECAST_SQL = _refresh_sql(
    f"(SELECT * FROM forecasted_weather WHERE loaded_at < {_AS_OF})",
    f"(SELECT * FROM forecasted_weather WHERE date >= {_AS_OF} - INTERVAL 3 DAY)",
    lambda src: _pivot_sql(_staged_weather_sql(src, "timestamp_15min", True)))


def weather_points_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather point: first and last hour of its actuals, and the hours and gaps missing between them.

    Points without rows and rows of unlisted points are both kept, so a feed that
    stopped or was never requested shows as well.
    """
    points = read_table(spark, tables_dir, "weather_points").select("location_id", "city")
    found = missing_slots(read_table(spark, tables_dir, "historical_weather"), ["location_id"], "date", 3600)
    counts = ("expected", "present", "missing", "gap_runs")
    return points.join(found, on="location_id", how="full").select(
        "location_id", "city", F.col("first_start").alias("first_hour"), F.col("last_start").alias("last_hour"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
