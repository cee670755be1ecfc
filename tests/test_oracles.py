"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from wattline.plans import energy_load, marts, models, price_reports, raw_checks, staging, weather, weather_load
from wattline.sources import series_catalog

CASES = [
    ("stage_consumption", staging.staged_consumption, staging.STAGED_CONSUMPTION_SQL),
    ("stage_generation", staging.staged_generation, staging.STAGED_GENERATION_SQL),
    ("stage_prices", staging.staged_prices, staging.STAGED_PRICES_SQL),
    ("check_not_null", raw_checks.check_not_null, raw_checks.NULL_STARTS_SQL),
    ("check_unique", raw_checks.check_unique, raw_checks.REPEATED_STARTS_SQL),
    ("check_unique_combination", raw_checks.check_unique_combination, raw_checks.REPEATED_POINTS_SQL),
    ("time_spine", raw_checks.time_spine, raw_checks.TIME_SPINE_SQL),
    ("local_day_range", raw_checks.local_day_range, raw_checks.LOCAL_DAY_RANGE_SQL),
    ("dedupe_raw_latest", raw_checks.dedupe_raw_latest, raw_checks.LATEST_GENERATION_SQL),
    ("interpolate_linear", weather.interpolate_weather, weather.INTERPOLATED_WEATHER_SQL),
    ("pivot_weather_actual", weather.pivot_weather_actual, weather.PIVOT_WEATHER_ACTUAL_SQL),
    ("pivot_weather_forecast", weather.pivot_weather_forecast, weather.PIVOT_WEATHER_FORECAST_SQL),
    ("stage_generation_forecast", staging.staged_generation_forecast,
     staging.STAGED_GENERATION_FORECAST_SQL),
    ("mart_daily_kpis", marts.mart_daily_kpis, marts.DAILY_KPIS_SQL),
    ("per_area_daily_kpis", marts.per_area_daily_kpis, marts.PER_AREA_DAILY_KPIS_SQL),
    ("daily_rollup", marts.daily_rollup, marts.DAILY_ROLLUP_SQL),
    ("zone_prices_long", marts.zone_prices_long, marts.ZONE_PRICES_LONG_SQL),
    ("cross_source_spine", raw_checks.cross_source_spine, raw_checks.CROSS_SOURCE_SPINE_SQL),
    ("local_midnight_epoch", weather_load.local_midnight_epoch, weather_load.LOCAL_MIDNIGHT_EPOCH_SQL),
    ("mart_generation_stack", marts.mart_generation_stack, marts.GENERATION_STACK_SQL),
    ("mart_cross_border_prices", marts.mart_cross_border_prices, marts.CROSS_BORDER_PRICES_SQL),
    ("price_heatmap", marts.price_heatmap, marts.PRICE_HEATMAP_SQL),
    ("priced_slot_weighted_price", marts.priced_slot_weighted_price,
     marts.PRICED_SLOT_WEIGHTED_PRICE_SQL),
    ("scan_locale_csv", energy_load.scan_locale_csv, energy_load.SCAN_LOCALE_CSV_SQL),
    ("localize_to_utc", energy_load.localize_to_utc, energy_load.LOCALIZE_TO_UTC_SQL),
    ("rejected_energy_lines", energy_load.rejected_energy_lines, energy_load.REJECTED_ENERGY_LINES_SQL),
    ("stage_weather_actual", staging.staged_weather_actual, weather.STAGED_WEATHER_ACTUAL_SQL),
    ("stage_weather_forecast", staging.staged_weather_forecast, weather.STAGED_WEATHER_FORECAST_SQL),
    ("lead_columns", weather.lead_weather_columns, weather.LEAD_WEATHER_SQL),
    ("unpack_weather_responses", weather_load.unpack_weather_responses,
     weather_load.UNPACK_WEATHER_RESPONSES_SQL),
    ("rejected_weather_responses", weather_load.rejected_weather_responses,
     weather_load.REJECTED_WEATHER_RESPONSES_SQL),
    ("sanitize_identifiers", energy_load.sanitize_identifiers, energy_load.SANITIZE_IDENTIFIERS_SQL),
    ("load_energy_files", energy_load.load_energy_files, energy_load.LOAD_ENERGY_FILES_SQL),
    ("data_quality_report", raw_checks.data_quality_report, raw_checks.DATA_QUALITY_REPORT_SQL),
    ("missing_slots_report", raw_checks.missing_slots_report, raw_checks.MISSING_SLOTS_REPORT_SQL),
    ("backfill_energy_by_year", energy_load.backfill_energy_by_year,
     energy_load.BACKFILL_ENERGY_BY_YEAR_SQL),
    ("write_landing_parquet", energy_load.write_landing_parquet, energy_load.WRITE_LANDING_PARQUET_SQL),
    ("load_energy_range", energy_load.load_energy_range, energy_load.LOAD_ENERGY_RANGE_SQL),
    ("append_raw_keyed", energy_load.append_raw_keyed, energy_load.APPEND_RAW_KEYED_SQL),
    ("load_weather_responses", weather_load.load_weather_responses,
     weather_load.LOAD_WEATHER_RESPONSES_SQL),
    ("load_weather_range", weather_load.load_weather_range, weather_load.LOAD_WEATHER_RANGE_SQL),
    ("backfill_weather_by_year", weather_load.backfill_weather_by_year,
     weather_load.BACKFILL_WEATHER_BY_YEAR_SQL),
    ("flatten_series_catalog", series_catalog.flatten_series_catalog, series_catalog.SERIES_MODULES_SQL),
    ("merit_order_curve", price_reports.merit_order_curve, price_reports.MERIT_ORDER_CURVE_SQL),
    ("price_stress_episodes", price_reports.price_stress_episodes, price_reports.PRICE_STRESS_EPISODES_SQL),
    ("day_ahead_forecast_errors", price_reports.day_ahead_forecast_errors, price_reports.DAY_AHEAD_FORECAST_ERRORS_SQL),
    ("training_rows_solar", models.training_rows_solar, models.TRAINING_ROWS_SOLAR_SQL),
    ("training_rows_wind", models.training_rows_wind, models.TRAINING_ROWS_WIND_SQL),
]
TABLES = ["actual_consumption", "actual_energy_generation", "forecasted_energy_generation_day_ahead",
          "market_prices_whole_sale", "historical_weather", "forecasted_weather", "weather_requests", "energy_files",
          "weather_responses", "weather_points", "series_catalog"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)
    if isinstance(v, float):
        # doubles summed in another order may differ in the last bits
        return Decimal(f"{v:.12g}")
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    tables_dir = str(data_root / folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got = _rows([tuple(r) for r in query(spark, tables_dir).collect()])
    assert got == expected
