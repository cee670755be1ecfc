"""Key tests, gap reports, time axes and keyed maintenance of the raw feed tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import BERLIN, local_midnight, utc_date
from wattline.operators import tables
from wattline.operators.dedupe import latest_per_key
from wattline.operators.gaps import missing_slots
from wattline.operators.quality import null_keys, repeated_keys
from wattline.operators.spine import cross_source_spine as spine_across
from wattline.operators.spine import time_spine as spine_of
from wattline.plans.feeds import CONSUMPTION, ENERGY_FEEDS, FEEDS_BY_TABLE, GENERATION, MAIN_AREA
from wattline.session import new_run_folder
from wattline.sources.raw_tables import WEATHER_RAW_TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def energy_null_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw energy rows without an interval start, per source table."""
    return _union([null_keys(read_table(spark, tables_dir, f.table), "Datum_von",
                             [F.lit(f.table).alias("table_name"), "area", "loaded_at"])
                   for f in ENERGY_FEEDS])


def energy_repeated_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(area, start) keys held by more than one raw row, per source table."""
    return _union([repeated_keys(read_table(spark, tables_dir, f.table), ["area", "Datum_von"],
                                 ["Datum_von"])
                   .select(F.lit(f.table).alias("table_name"), "area", "Datum_von", "n")
                   for f in ENERGY_FEEDS])


def weather_repeated_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(point, time) pairs held by more than one raw weather row."""
    return _union([repeated_keys(read_table(spark, tables_dir, t), ["location_id", "date"])
                   .select(F.lit(t).alias("table_name"), "location_id", "date", "n")
                   for t in WEATHER_RAW_TABLES])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy_null_starts(spark, tables_dir)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy_repeated_starts(spark, tables_dir)


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_repeated_points(spark, tables_dir)


TESTS = (
    [(f.table, "not_null") for f in ENERGY_FEEDS]
    + [(f.table, "unique") for f in ENERGY_FEEDS]
    + [(t, "unique_combination") for t in WEATHER_RAW_TABLES]
)


def quality_report(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """Failures per (table, test); failing keys and the run status are kept in ``out_root``.

    The failing keys of every test are written to ``failing_keys/<test>`` and the
    counts to ``report``; ``status`` holds ``failed`` when any count is above zero.
    """
    failing = {
        "not_null": energy_null_starts(spark, tables_dir),
        "unique": energy_repeated_starts(spark, tables_dir),
        "unique_combination": weather_repeated_points(spark, tables_dir),
    }
    for test, keys in failing.items():
        keys.write.mode("errorifexists").parquet(f"{out_root}/failing_keys/{test}")
    stored = {test: spark.read.parquet(f"{out_root}/failing_keys/{test}") for test in failing}
    counts = _union([df.groupBy("table_name").agg(F.count(F.lit(1)).alias("failures"))
                     .withColumn("test", F.lit(test)) for test, df in stored.items()])
    all_tests = spark.createDataFrame(TESTS, "table_name string, test string")
    report = (all_tests.join(counts, on=["table_name", "test"], how="left")
              .select("table_name", "test",
                      F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))
    report.write.mode("errorifexists").parquet(f"{out_root}/report")
    report = spark.read.parquet(f"{out_root}/report")
    failed = report.where(F.col("failures") > 0).limit(1).count() > 0
    spark.createDataFrame([("failed" if failed else "passed",)], "status string") \
        .write.mode("errorifexists").parquet(f"{out_root}/status")
    return report


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All key tests over the raw feeds, with failure counts per table and test."""
    return quality_report(spark, tables_dir, new_run_folder(spark, "quality"))


def missing_slots_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing interval starts and gap runs per raw energy feed and area."""
    return _union([missing_slots(read_table(spark, tables_dir, f.table), ["area"], "Datum_von",
                                 f.step_seconds)
                   .select(F.lit(f.table).alias("table_name"), "*")
                   for f in ENERGY_FEEDS])


def dedupe_raw_latest(spark: SparkSession, tables_dir: str, table: str = GENERATION.table) -> DataFrame:
    """One row per (area, start) of a raw energy table: the latest load."""
    feed = FEEDS_BY_TABLE[table]
    raw = read_table(spark, tables_dir, table)
    return latest_per_key(raw, ["area", "Datum_von"], ["loaded_at", *feed.raw_columns])


def berlin_day_rows(raw: DataFrame, start_day: dt.date, end_day: dt.date,
                    time_col: str = "Datum_von", zone: str = BERLIN) -> DataFrame:
    """Rows whose start lies in whole local days ``start_day``..``end_day`` (half-open bounds)."""
    lo = local_midnight(F.lit(start_day), zone)
    hi = local_midnight(F.date_add(F.lit(end_day), 1), zone)
    return raw.where((F.col(time_col) >= lo) & (F.col(time_col) < hi))


def local_day_range(spark: SparkSession, tables_dir: str, start_day="2024-10-20",
                    end_day=None) -> DataFrame:
    """Raw consumption rows of whole Berlin days, repeats included."""
    start = dt.date.fromisoformat(str(start_day))
    end = dt.date.fromisoformat(str(end_day)) if end_day else start
    return berlin_day_rows(read_table(spark, tables_dir, CONSUMPTION.table), start, end)


def time_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 15-minute slot between each area's first and last consumption start."""
    return spine_of(read_table(spark, tables_dir, CONSUMPTION.table), "Datum_von", ["area"])


def cross_source_spine(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA) -> DataFrame:
    """The wide table's axis: first consumption start of the area to the last weather hour."""
    consumption = read_table(spark, tables_dir, CONSUMPTION.table).where(F.col("area") == F.lit(area))
    return spine_across(consumption, "Datum_von", read_table(spark, tables_dir, "historical_weather"),
                        "date")


# Keyed maintenance of a raw table ------------------------------------------------------------

RAW_PARTITION = "start_date"


def latest_consumption(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["area", "Datum_von"], ["loaded_at", *CONSUMPTION.raw_columns])


def apply_late_batch(spark: SparkSession, table_path: str, batch: DataFrame,
                     staging_root: str) -> DataFrame:
    """Replace or insert whole consumption rows by (area, start) from a late batch.

    The table is partitioned by UTC day of the start; only days holding a batch
    row are rewritten, their other rows carried over.  Returns the whole table.
    """
    keyed = latest_consumption(batch).withColumn(RAW_PARTITION, utc_date(F.col("Datum_von")))
    tables.upsert_partitions(spark, table_path, keyed, ["area", "Datum_von"], RAW_PARTITION,
                             staging_root, sort_cols=["area", "Datum_von"])
    return spark.read.parquet(table_path).drop(RAW_PARTITION)


def write_keyed_consumption(rows: DataFrame, table_path: str) -> None:
    """Store consumption rows reduced to one per key, partitioned by UTC day of the start."""
    keyed = latest_consumption(rows).withColumn(RAW_PARTITION, utc_date(F.col("Datum_von")))
    tables.write_partitioned(keyed, table_path, [RAW_PARTITION], ["area", "Datum_von"])



# Reference SQL (DuckDB) for the key tests, the day filter, the spine and the dedupe.
NULL_STARTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS table_name, area, loaded_at FROM {f.table} WHERE Datum_von IS NULL"
    for f in ENERGY_FEEDS)

REPEATED_STARTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.table}' AS table_name, area, Datum_von, count(*) AS n FROM {f.table} "
    f"WHERE Datum_von IS NOT NULL GROUP BY area, Datum_von HAVING count(*) > 1"
    for f in ENERGY_FEEDS)

REPEATED_POINTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, location_id, date, count(*) AS n FROM {t} "
    f"GROUP BY location_id, date HAVING count(*) > 1"
    for t in WEATHER_RAW_TABLES)

TIME_SPINE_SQL = """
SELECT area, lo + k * INTERVAL 15 MINUTE AS timestamp_15min
FROM (SELECT area, min(Datum_von) AS lo, max(Datum_von) AS hi
      FROM actual_consumption WHERE Datum_von IS NOT NULL GROUP BY area) b,
     range(0, CAST(epoch(hi - lo) / 900 AS BIGINT) + 1) r(k)
"""

LOCAL_DAY_RANGE_SQL = """
SELECT * FROM actual_consumption
WHERE Datum_von >= timezone('Europe/Berlin', TIMESTAMP '2024-10-20 00:00:00')
  AND Datum_von <  timezone('Europe/Berlin', TIMESTAMP '2024-10-21 00:00:00')
"""

LATEST_GENERATION_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY area, Datum_von "
    "ORDER BY loaded_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in GENERATION.raw_columns)
    + ", Datum_bis DESC NULLS LAST) AS rn FROM actual_energy_generation "
    "WHERE Datum_von IS NOT NULL) WHERE rn = 1")

CROSS_SOURCE_SPINE_SQL = (
    "SELECT lo + k * INTERVAL 15 MINUTE AS timestamp_15min FROM "
    f"(SELECT (SELECT min(Datum_von) FROM actual_consumption WHERE area = '{MAIN_AREA}') AS lo, "
    "(SELECT max(date) FROM historical_weather) AS hi) b, "
    "range(0, CAST(epoch(hi - lo) / 900 AS BIGINT) + 1) r(k) WHERE lo <= hi")

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{f.table}' AS table_name, 'not_null' AS test, count(*) AS failures FROM {f.table} "
     f"WHERE Datum_von IS NULL" for f in ENERGY_FEEDS]
    + [f"SELECT '{f.table}', 'unique', count(*) FROM (SELECT area, Datum_von FROM {f.table} "
       f"WHERE Datum_von IS NOT NULL GROUP BY area, Datum_von HAVING count(*) > 1)" for f in ENERGY_FEEDS]
    + [f"SELECT '{t}', 'unique_combination', count(*) FROM (SELECT location_id, date FROM {t} "
       f"GROUP BY location_id, date HAVING count(*) > 1)" for t in WEATHER_RAW_TABLES])


def _missing_slots_sql(table: str, step: int) -> str:
    return (f"SELECT '{table}' AS table_name, area, to_timestamp(lo) AS first_start, "
            f"to_timestamp(hi) AS last_start, (hi - lo) // {step} + 1 AS expected, "
            f"count(t) AS present, (hi - lo) // {step} + 1 - count(t) AS missing, "
            f"count(CASE WHEN t - prev > {step} THEN 1 END) AS gap_runs FROM ("
            f"SELECT area, t, lo, hi, lag(t) OVER (PARTITION BY area ORDER BY t) AS prev FROM ("
            f"SELECT DISTINCT s.area, s.t, b.lo, b.hi FROM (SELECT area, epoch(Datum_von)::BIGINT AS t "
            f"FROM {table} WHERE Datum_von IS NOT NULL) s JOIN (SELECT area, min(epoch(Datum_von))::BIGINT "
            f"AS lo, max(epoch(Datum_von))::BIGINT AS hi FROM {table} WHERE Datum_von IS NOT NULL "
            f"GROUP BY area) b USING (area) WHERE (s.t - b.lo) % {step} = 0)) GROUP BY area, lo, hi")


MISSING_SLOTS_REPORT_SQL = " UNION ALL ".join(_missing_slots_sql(f.table, f.step_seconds)
                                              for f in ENERGY_FEEDS)

LATEST_CONSUMPTION_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY area, Datum_von "
    "ORDER BY loaded_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in CONSUMPTION.raw_columns)
    + ", Datum_bis DESC NULLS LAST) AS rn FROM actual_consumption "
    "WHERE Datum_von IS NOT NULL) WHERE rn = 1")
