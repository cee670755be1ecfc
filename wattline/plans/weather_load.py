"""Load packed weather responses into the raw hourly and 15-minute weather tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import (
    BERLIN, UTC, epoch_millis, local_midnight, parse_calendar_day, utc_date, utc_literal,
)
from wattline.operators import tables
from wattline.session import new_run_folder
from wattline.sources import weather_responses as W
from wattline.sources.raw_tables import read_table

RAW_TABLE_BY_RESOLUTION = {"hourly": "historical_weather", "minutely_15": "forecasted_weather"}
WIND_NAMES = {"hourly": ("wind_speed_100m", "wind_direction_100m"),
              "minutely_15": ("wind_speed_80m", "wind_direction_80m")}


def raw_weather_rows(wide: DataFrame, resolution: str, loaded_at) -> DataFrame:
    """Rows of one resolution in the raw table layout, wind under the requested names."""
    speed, direction = WIND_NAMES[resolution]
    return (wide.where(F.col("resolution") == F.lit(resolution))
            .select("location_id", "city", "date", utc_literal(loaded_at).alias("loaded_at"),
                    "temperature_2m", F.col("wind_speed").alias(speed),
                    F.col("wind_direction").alias(direction), "snowfall", "precipitation",
                    "shortwave_radiation", "direct_radiation", "diffuse_radiation"))


def load_responses(spark: SparkSession, responses: DataFrame, requests: DataFrame,
                   points: DataFrame, out_root: str, loaded_at: dt.datetime | None = None,
                   date_filter=None) -> DataFrame:
    """Unpack, append to ``raw/<table>``, quarantine rejects and write landing copies.

    Landing copies go to ``landing/weather`` partitioned by request and point.
    ``date_filter`` optionally restricts the loaded rows.  Returns the loaded rows.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    # a response is small while packed and gives thousands of rows, so a few input files must not decide who unpacks them
    dealt = responses.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "request_id", "location_index")
    wide = W.unpack_wide(dealt, requests, points)
    if date_filter is not None:
        wide = wide.where(date_filter)
    wide = tables.stage_by(wide, f"{out_root}/staging/unpacked", ["resolution"], spread=None).select(*wide.columns)
    rejected = W.rejected_responses(responses, requests) \
        .withColumn("quarantined_at", utc_literal(loaded_at))
    tables.append(rejected, f"{out_root}/quarantine/weather_responses")
    for resolution, table in RAW_TABLE_BY_RESOLUTION.items():
        tables.append(raw_weather_rows(wide, resolution, loaded_at), f"{out_root}/raw/{table}")
    tables.write_partitioned(wide, f"{out_root}/landing/weather", ["request_id", "location_id"],
                             ["date"], spread="count")
    return wide


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "weather_responses"),
            read_table(spark, tables_dir, "weather_requests"),
            read_table(spark, tables_dir, "weather_points"))


def unpack_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point, time step and variable of every unpackable response."""
    responses, requests, _ = _inputs(spark, tables_dir)
    return W.unpack_long(responses, requests)


def rejected_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses that cannot be unpacked, with the reason."""
    responses, requests, _ = _inputs(spark, tables_dir)
    return W.rejected_responses(responses, requests)


def load_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole weather load; returns the rows appended to the raw weather tables."""
    responses, requests, points = _inputs(spark, tables_dir)
    return load_responses(spark, responses, requests, points, new_run_folder(spark, "weather-load"))


def load_weather_range(spark: SparkSession, tables_dir: str, resolution: str = "minutely_15",
                       start_day=None, end_day=None) -> DataFrame:
    """Load one resolution for whole GMT days ``start_day``..``end_day`` (default: all)."""
    responses, requests, points = _inputs(spark, tables_dir)
    cond = F.col("resolution") == F.lit(resolution)
    if start_day is not None:
        cond = cond & (F.col("date") >= utc_literal(start_day))
    if end_day is not None:
        end = dt.date.fromisoformat(str(end_day)) + dt.timedelta(days=1)
        cond = cond & (F.col("date") < utc_literal(end))
    return load_responses(spark, responses, requests, points,
                          new_run_folder(spark, "weather-range"), date_filter=cond)


def year_pieces(wide: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows loaded, points covered and responses rejected per (resolution, UTC year)."""
    loaded = (wide.groupBy(F.col("resolution").alias("_l_res"),
                           F.year(utc_date(F.col("date"))).alias("_l_year"))
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("location_id").alias("points")))
    bad = (rejected.groupBy(F.col("resolution").alias("_b_res"), F.col("year").alias("_b_year"))
           .agg(F.count(F.lit(1)).alias("rejected")))
    joined = loaded.join(bad, on=(F.col("_l_res").eqNullSafe(F.col("_b_res"))) &
                         (F.col("_l_year") == F.col("_b_year")), how="full")
    return joined.select(
        F.coalesce("_l_res", "_b_res").alias("resolution"),
        F.coalesce("_l_year", "_b_year").cast("int").alias("year"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
    )


def backfill_weather(spark: SparkSession, responses: DataFrame, requests: DataFrame,
                     points: DataFrame, out_root: str, loaded_at: dt.datetime | None = None,
                     parallelism: int = 4) -> DataFrame:
    """Load responses in (resolution, year) pieces; a failing piece does not stop the rest."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    wide = tables.stage_by(W.unpack_wide(responses, requests, points)
                           .withColumn("_year", F.year(utc_date(F.col("date")))),
                           f"{out_root}/staging/unpacked", ["resolution", "_year"])
    checked = W.with_requests(responses, requests).where(F.col("reason").isNotNull())
    rejected = checked.select("request_id", "location_index", "reason", "resolution",
                              F.year(utc_date(F.timestamp_seconds(F.col("time")))).alias("year"))
    tables.append(rejected.withColumn("quarantined_at", utc_literal(loaded_at)),
                  f"{out_root}/quarantine/weather_responses")
    pieces = [(r["resolution"], r["_year"]) for r in
              wide.select("resolution", "_year").distinct().collect()]

    def load_piece(piece):
        resolution, year = piece
        try:
            rows = wide.where((F.col("resolution") == F.lit(resolution)) & (F.col("_year") == F.lit(year)))
            table = RAW_TABLE_BY_RESOLUTION[resolution]
            tables.append(raw_weather_rows(rows, resolution, loaded_at), f"{out_root}/raw/{table}")
            return resolution, year, "loaded", None
        except Exception as err:  # reported per piece; the other pieces keep loading
            return resolution, year, "failed", str(err)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = list(pool.map(load_piece, pieces))
    log_schema = "resolution string, year int, status string, error string"
    tables.append(spark.createDataFrame(outcomes, log_schema), f"{out_root}/backfill_log")
    return year_pieces(wide.drop("_year"), rejected).where(
        (F.col("rows") > 0) | (F.col("rejected") > 0))


def backfill_weather_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all stored responses in calendar-year pieces per resolution."""
    responses, requests, points = _inputs(spark, tables_dir)
    return backfill_weather(spark, responses, requests, points,
                            new_run_folder(spark, "weather-backfill"))


def request_day_bounds(requests: DataFrame) -> DataFrame:
    """Epoch milliseconds of the requested days' midnights in GMT and in Berlin."""
    start = parse_calendar_day(F.col("start_date"))
    end = parse_calendar_day(F.col("end_date"))
    return requests.select(
        "request_id",
        epoch_millis(local_midnight(start, UTC)).alias("start_gmt"),
        epoch_millis(local_midnight(start, BERLIN)).alias("start_berlin"),
        epoch_millis(local_midnight(end, UTC)).alias("end_gmt"),
        epoch_millis(local_midnight(end, BERLIN)).alias("end_berlin"),
        epoch_millis(local_midnight(F.date_add(end, 1), BERLIN)).alias("end_next_berlin"),
    )


def local_midnight_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weather request's day bounds as epoch milliseconds."""
    return request_day_bounds(read_table(spark, tables_dir, "weather_requests"))


# Reference SQL (DuckDB) for the request day bounds.
def _day_sql(col: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}|\d{4}\.\d{2}\.\d{2}"
    return (f"CASE WHEN regexp_full_match({col}, '{pattern}') "
            f"THEN CAST(try_strptime(replace({col}, '.', '-'), '%Y-%m-%d') AS DATE) END")


def _midnight_ms_sql(day: str, zone: str) -> str:
    return f"epoch_ms(timezone('{zone}', CAST({day} AS TIMESTAMP)))"


LOCAL_MIDNIGHT_EPOCH_SQL = (
    f"SELECT request_id, {_midnight_ms_sql(_day_sql('start_date'), 'UTC')} AS start_gmt, "
    f"{_midnight_ms_sql(_day_sql('start_date'), BERLIN)} AS start_berlin, "
    f"{_midnight_ms_sql(_day_sql('end_date'), 'UTC')} AS end_gmt, "
    f"{_midnight_ms_sql(_day_sql('end_date'), BERLIN)} AS end_berlin, "
    f"{_midnight_ms_sql(_day_sql('end_date') + ' + INTERVAL 1 DAY', BERLIN)} AS end_next_berlin "
    "FROM weather_requests")


# Reference SQL (DuckDB) for unpacking responses.
_CHECKED_RESPONSES_SQL = (
    "checked AS (SELECT r.*, q.resolution, q.location_ids, q.variables AS names, "
    "CASE WHEN q.request_id IS NULL THEN 'no_request' "
    "WHEN r.location_index < 0 OR r.location_index >= len(q.location_ids) THEN 'bad_index' "
    "WHEN len(r.variables) <> len(q.variables) THEN 'variable_count' "
    "WHEN r.step <= 0 OR len(list_filter(r.variables, lambda a: a IS NULL OR len(a) * r.step <> "
    "r.time_end - r.time)) > 0 THEN 'length' END AS reason "
    "FROM weather_responses r LEFT JOIN weather_requests q USING (request_id))")

REJECTED_WEATHER_RESPONSES_SQL = (
    f"WITH {_CHECKED_RESPONSES_SQL} SELECT request_id, location_index, reason FROM checked "
    "WHERE reason IS NOT NULL")

UNPACK_WEATHER_RESPONSES_SQL = (
    f"WITH {_CHECKED_RESPONSES_SQL}, ok AS (SELECT * FROM checked WHERE reason IS NULL), "
    "per_var AS (SELECT request_id, location_ids[location_index + 1] AS location_id, resolution, "
    "time, step, names[j] AS variable, variables[j] AS vals FROM ok, "
    "LATERAL (SELECT unnest(generate_series(1, len(names))) AS j)), "
    "cells AS (SELECT *, unnest(generate_series(1, len(vals))) AS i FROM per_var) "
    "SELECT request_id, location_id, resolution, to_timestamp(time + (i - 1) * step) AS date, variable, "
    "CASE WHEN isnan(vals[i]) THEN NULL ELSE vals[i] END AS value FROM cells")


def _wide_unpack_sql() -> str:
    from wattline.sources.weather_responses import MEASURES, VARIABLES_BY_RESOLUTION

    def value(measure: str) -> str:
        cases = []
        for resolution, pairs in VARIABLES_BY_RESOLUTION.items():
            name = dict(pairs)[measure]
            pos = f"list_position(names, '{name}')"
            cases.append(f"WHEN '{resolution}' THEN CASE WHEN {pos} > 0 THEN "
                         f"CASE WHEN isnan(variables[{pos}][i + 1]) THEN NULL "
                         f"ELSE variables[{pos}][i + 1] END END")
        return f"CASE resolution {' '.join(cases)} END AS {measure}"

    return (f"WITH {_CHECKED_RESPONSES_SQL}, ok AS (SELECT * FROM checked WHERE reason IS NULL), "
            "steps AS (SELECT *, location_ids[location_index + 1] AS loc, "
            "unnest(generate_series(0, (time_end - time) // step - 1)) AS i FROM ok) "
            "SELECT request_id, resolution, loc AS location_id, p.city, "
            f"to_timestamp(time + i * step) AS date, {', '.join(value(m) for m in MEASURES)} "
            "FROM steps LEFT JOIN weather_points p ON p.location_id = steps.loc")


LOAD_WEATHER_RESPONSES_SQL = _wide_unpack_sql()
LOAD_WEATHER_RANGE_SQL = f"SELECT * FROM ({LOAD_WEATHER_RESPONSES_SQL}) WHERE resolution = 'minutely_15'"
BACKFILL_WEATHER_BY_YEAR_SQL = (
    f"WITH loaded AS (SELECT resolution, year(date) AS year, count(*) AS rows, "
    f"count(DISTINCT location_id) AS points FROM ({LOAD_WEATHER_RESPONSES_SQL}) GROUP BY ALL), "
    f"{_CHECKED_RESPONSES_SQL}, bad AS (SELECT resolution, year(to_timestamp(time)) AS year, "
    "count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY ALL) "
    "SELECT coalesce(l.resolution, b.resolution) AS resolution, "
    "CAST(coalesce(l.year, b.year) AS INTEGER) AS year, coalesce(l.rows, 0) AS rows, "
    "coalesce(l.points, 0) AS points, coalesce(b.rejected, 0) AS rejected "
    "FROM loaded l FULL JOIN bad b ON l.resolution IS NOT DISTINCT FROM b.resolution "
    "AND l.year = b.year")
