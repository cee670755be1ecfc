"""The nightly chain: load landed feeds, refresh the weather tables, rebuild wide table,
reports and models.

The warehouse notes which landed files and responses it holds, so each run loads
only new ones.  Every step writes its result below one warehouse folder, and later steps read
those stored tables rather than recomputing them, so a lost executor costs at
most the step it was running.  Returns a log with one row per written table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import utc_literal
from wattline.ml import attribution
from wattline.ml import models as M
from wattline.operators import tables
from wattline.operators.tables import table_exists
from wattline.plans import energy_load, marts, weather, weather_load, wide
from wattline.plans import models as model_reports
from wattline.plans.feeds import FEEDS_BY_TABLE, MAIN_AREA
from wattline.session import materialize, new_run_folder
from wattline.sources.raw_tables import read_table
from wattline.sources.weather_responses import with_requests


def _with_new_rows(spark: SparkSession, given: DataFrame, appended_path: str) -> DataFrame:
    if not table_exists(spark, appended_path):
        return given
    appended = spark.read.option("mergeSchema", "true").parquet(appended_path)
    return given.unionByName(appended.select(*[c for c in given.columns if c in appended.columns]),
                             allowMissingColumns=True)


def load_new(spark: SparkSession, inputs: DataFrame, keys: list[str], noted: str,
             load: Callable[[DataFrame], DataFrame]) -> int:
    """Hand ``load`` those rows of ``inputs`` whose keys are not yet in the table ``noted``, then note them.

    A run that ends between the two steps loads the same inputs again; the latest-load
    pick of the staged tables then keeps one copy of each row.  Returns the number of new keys.
    """
    # as text, missing keys compare as equal too
    key = F.to_json(F.struct(*keys)).alias("input")
    earlier = spark.read.parquet(noted) if tables.table_exists(spark, noted) else None
    new = materialize(tables.new_keys_only(inputs.select(key).distinct(), earlier, ["input"]))
    if found := new.count():
        load(inputs.join(new, key == new["input"], "left_semi"))
        tables.append(new, noted)
    return found


def load_new_inputs(spark: SparkSession, files: DataFrame, responses: DataFrame, requests: DataFrame,
                    points: DataFrame, warehouse: str, loaded_at: dt.datetime) -> tuple[int, int]:
    """Load the energy files and weather responses that ``warehouse`` lacks; returns how many of each.

    ``<warehouse>/load_log`` gets one row per raw table with the rows added and the files or responses they came from.
    """
    def note(added: DataFrame) -> None:
        tables.append(added.withColumn("loaded_at", utc_literal(loaded_at)), f"{warehouse}/load_log")

    def load_files(new: DataFrame) -> None:
        stored = energy_load.store_lines(spark, new, warehouse, loaded_at)
        note(stored.groupBy(F.col("feed").alias("table_name"))
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("inputs")))

    def load_responses(new: DataFrame) -> None:
        weather_load.load_responses(spark, new, requests, points, warehouse, loaded_at)
        gave_rows = with_requests(new, requests).where("reason IS NULL AND time_end > time")
        table = F.create_map(*[F.lit(x) for pair in weather_load.RAW_TABLE_BY_RESOLUTION.items() for x in pair])
        note(gave_rows.groupBy(table[F.col("resolution")].alias("table_name"))
             .agg(F.sum(F.expr("(time_end - time) DIV step")).alias("rows"), F.count(F.lit(1)).alias("inputs")))

    return (load_new(spark, files, ["file_name"], f"{warehouse}/loaded/energy_files", load_files),
            load_new(spark, responses, ["request_id", "location_index"], f"{warehouse}/loaded/weather_responses", load_responses))


# Runs that refresh only what new inputs touch ---------------------------------------------------

def appended_rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The raw table ``name`` of the warehouse with all its usual columns, without rows if nothing was loaded yet."""
    if name in FEEDS_BY_TABLE:
        keys, measures = "area string, Datum_von timestamp, Datum_bis timestamp", [f"{c} double" for c in FEEDS_BY_TABLE[name].raw_columns]
    else:
        keys = "location_id long, city string, date timestamp"
        columns = weather.HOURLY_RAW_MEASURES if name == "historical_weather" else weather.FORECAST_RAW_MEASURES
        measures = [f"{c} float" for c in columns]
    usual = spark.createDataFrame([], ", ".join([keys, "loaded_at timestamp", *measures]))
    path = f"{warehouse}/raw/{name}"
    if not table_exists(spark, path):
        return usual
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    return usual.unionByName(stored.select(*[c for c in usual.columns if c in stored.columns]), allowMissingColumns=True)


def refresh_tables(spark: SparkSession, warehouse: str, loaded_at: dt.datetime, area: str = MAIN_AREA) -> None:
    """Bring weather tables, wide table and reports up to date with the rows loaded at ``loaded_at``.

    Which slots are computed again follows from these rows, wherever in time they lie.
    """
    raw = {name: appended_rows(spark, warehouse, name) for name in wide.WIDE_INPUTS}
    new = {name: rows.where(F.col("loaded_at") == utc_literal(loaded_at)) for name, rows in raw.items()}
    staging, stored = f"{warehouse}/staging", {}
    for name, source, build, rebuild in (
            ("weather_actual_15min", "historical_weather", weather.weather_actual_15min, weather.actual_rows_of),
            ("weather_forecast_15min", "forecasted_weather", weather.weather_forecast_15min, weather.forecast_rows_of)):
        path = f"{warehouse}/{name}"
        if not table_exists(spark, path):
            weather.write_weather_table(build(raw[source]), path)
        elif not new[source].isEmpty():
            if source == "historical_weather":
                held_until = spark.read.parquet(path).agg(F.unix_seconds(F.max(weather.SLOT))).first()[0]
                slots = weather.touched_actual_slots(raw[source], new[source], held_until)
            else:
                slots = new[source].select(F.col("date").alias(weather.SLOT)).distinct()
            weather.upsert_slots(spark, path, rebuild(raw[source], materialize(slots)), staging)
        stored[name] = weather.read_weather_table(spark, path) if table_exists(spark, path) else build(raw[source])
    path = f"{warehouse}/wide_table"
    given = stored["weather_actual_15min"], stored["weather_forecast_15min"]
    if table_exists(spark, path):
        wide.refresh_wide_table(spark, path, raw, new, staging, area, *given)
    else:
        wide.write_wide_table(wide.wide_table_from(raw, area, *given), path)
    if table_exists(spark, path):
        for name, report in energy_reports(wide.read_wide_table(spark, path)).items():
            report.write.mode("overwrite").parquet(f"{warehouse}/marts/{name}")


def run_increment(spark: SparkSession, files: DataFrame, responses: DataFrame, requests: DataFrame, points: DataFrame,
                  warehouse: str, loaded_at: dt.datetime | None = None, area: str = MAIN_AREA) -> DataFrame:
    """One night on a warehouse in use: load the inputs that it lacks and refresh what depends on them.

    Returns for each raw table the rows of earlier runs, the rows added, and the files or responses that gave them.
    A further run without new inputs adds nothing.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    if any(load_new_inputs(spark, files, responses, requests, points, warehouse, loaded_at)):
        refresh_tables(spark, warehouse, loaded_at, area)
    names = spark.createDataFrame([(name,) for name in wide.WIDE_INPUTS], "table_name string")
    log = f"{warehouse}/load_log"
    loads = spark.read.parquet(log) if table_exists(spark, log) else spark.createDataFrame([], "table_name string, rows long, inputs long, loaded_at timestamp")
    now = F.col("loaded_at") == utc_literal(loaded_at)

    def total(column: str, which) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast("long")

    return names.join(loads, "table_name", "left").groupBy("table_name").agg(
        total("rows", ~now).alias("rows_before"), total("rows", now).alias("rows_added"), total("inputs", now).alias("inputs_added"))


def energy_reports(wide_df: DataFrame) -> dict[str, DataFrame]:
    """The reports that need no model."""
    reports = {
        "mart_daily_kpis": marts.daily_kpis_from_wide(wide_df),
        "mart_generation_stack": marts.generation_stack(wide_df),
        "mart_cross_border_prices": marts.cross_border_prices(wide_df),
    }
    reports["price_heatmap"] = marts.heatmap(reports["mart_cross_border_prices"])
    return reports


def run_nightly(spark: SparkSession, tables_dir: str, warehouse: str,
                as_of: dt.datetime | None = None, area: str = MAIN_AREA) -> DataFrame:
    """Run the whole chain once; ``warehouse`` keeps raw appends, tables, reports and models."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    log: list[tuple[str, str]] = []

    landed = [read_table(spark, tables_dir, name)
              for name in ("energy_files", "weather_responses", "weather_requests", "weather_points")]
    load_new_inputs(spark, *landed, warehouse, as_of)

    raw = {name: _with_new_rows(spark, read_table(spark, tables_dir, name), f"{warehouse}/raw/{name}")
           for name in wide.WIDE_INPUTS}
    staging = f"{warehouse}/staging"
    tables_out = {}
    for name, source, build in (
            ("weather_actual_15min", raw["historical_weather"], weather.weather_actual_15min),
            ("weather_forecast_15min", raw["forecasted_weather"], weather.weather_forecast_15min)):
        path = f"{warehouse}/{name}"
        if table_exists(spark, path):
            weather.refresh_weather_table(spark, path, source, as_of, build, staging)
        else:
            weather.write_weather_table(build(source), path)
        tables_out[name] = weather.read_weather_table(spark, path)
        log.append((name, path))

    wide_path = f"{warehouse}/wide_table"
    wide.write_wide_table(wide.wide_table_from(raw, area, tables_out["weather_actual_15min"],
                                               tables_out["weather_forecast_15min"]), wide_path)
    wide_df = wide.read_wide_table(spark, wide_path)
    log.append(("wide_table", wide_path))

    reports = energy_reports(wide_df)
    models_root = f"{warehouse}/models"
    solar_rows, wind_rows = M.training_rows_solar(wide_df), M.training_rows_wind(wide_df)
    trained = {}
    for spec, rows in ((M.SOLAR, solar_rows), (M.WIND_OFFSHORE, wind_rows),
                       (M.WIND_ONSHORE, wind_rows), (M.WIND_TOTAL, wind_rows)):
        trained[spec.name] = M.train_and_save(rows, spec, models_root)[0]
        log.append((spec.name, M.saved_path(models_root, spec)))
    reports["mart_solar_importance"] = model_reports.solar_importance(
        M.linear_weights(trained[M.SOLAR.name], M.SOLAR))
    scores = attribution.mean_abs_attribution(
        spark, M.saved_path(models_root, M.WIND_TOTAL), M.WIND_TOTAL, wind_rows,
        M.feature_means(wind_rows, M.WIND_TOTAL.features))
    reports["mart_wind_importance"] = model_reports.wind_importance(scores)
    reports["mart_wind_prediction"] = model_reports.wind_prediction(
        wide_df, trained[M.WIND_OFFSHORE.name], trained[M.WIND_ONSHORE.name])
    reports["mart_weather_generation"] = model_reports.weather_generation(
        wide_df, trained[M.WIND_TOTAL.name])
    for name, df in reports.items():
        path = f"{warehouse}/marts/{name}"
        df.write.mode("overwrite").parquet(path)
        log.append((name, path))

    logged = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(step).alias("step"), F.lit(path).alias("path"), "rows")
              for step, path in log if "/models/" not in path]
    return reduce(DataFrame.unionByName, logged)


def nightly_build(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """One nightly run into ``warehouse``, by default a new folder; returns the log of written tables."""
    return run_nightly(spark, tables_dir, warehouse or new_run_folder(spark, "nightly"))
