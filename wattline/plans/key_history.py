"""Key tests of each monthly load, from its own rows and the key counts that earlier loads left.

A load is all raw rows whose ``loaded_at`` lies in one UTC month.  Its rows are counted by key once.  These counts are stored,
so a later load finds the keys it repeats without reading raw rows again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.times import utc_date
from wattline.operators.tables import table_exists, write_partitioned
from wattline.plans.raw_checks import TESTS
from wattline.session import materialize, new_run_folder
from wattline.sources.raw_tables import ENERGY_RAW_TABLES, WEATHER_RAW_TABLES, read_table

KEY = ["table_name", "owner", "start"]
FOUND = "load_month date, table_name string, test string, new_rows long, new_failures long"


def _month(at: str) -> Column:
    return F.trunc(utc_date(F.col(at)), "month")


def _counted(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows by key and load month; a key is a start and the area or point it belongs to."""
    parts = []
    for name, rows in raw.items():
        owner, start = ("area", "Datum_von") if name in ENERGY_RAW_TABLES else ("location_id", "date")
        parts.append(rows.where("loaded_at IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.col(owner).cast("string").alias("owner"), F.col(start).alias("start"),
            _month("loaded_at").alias("load_month")))
    return reduce(DataFrame.unionByName, parts).groupBy(*KEY, "load_month").agg(F.count("*").alias("n"))


def check_new_loads(spark: SparkSession, raw: dict[str, DataFrame], store: str) -> DataFrame:
    """Tests every load that ``store`` doesn't hold yet and returns the history of all loads.

    ``raw`` holds the raw tables by name; only rows loaded after the last tested month are read.  A load is tested once, so call
    this when its month is over.  The report is written last: after a failure, the next call does the same loads again.
    """
    keys, reports = f"{store}/keys", f"{store}/reports"
    history = spark.read.parquet(reports) if table_exists(spark, reports) else None
    last = history.agg(F.max("load_month")).first()[0] if history is not None else None
    if last is not None:
        after = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        begin = F.to_timestamp(F.lit(f"{after} 00:00:00+00:00"))
        raw = {name: rows.where(F.col("loaded_at") >= begin) for name, rows in raw.items()}
    counts = materialize(_counted(raw))
    if counts.isEmpty():
        return _report(history if history is not None else spark.createDataFrame([], FOUND))
    everything = counts.withColumn("is_new", F.lit(True))
    if last is not None:
        # Only keys that start in the range of the new ones can repeat; the files are sorted by start.
        low, high = counts.agg(F.min("start"), F.max("start")).first()
        near = F.col("start").isNull() | F.col("start").between(F.lit(low), F.lit(high))
        held = spark.read.parquet(keys).where((F.col("load_month") <= F.lit(last)) & near)
        everything = everything.unionByName(held.withColumn("is_new", F.lit(False)))
    so_far = F.sum("n").over(Window.partitionBy(*KEY).orderBy("load_month"))
    rows = everything.withColumn("so_far", so_far).where("is_new")
    energy = F.col("table_name").isin(*ENERGY_RAW_TABLES)
    fails = ((F.col("so_far") > 1) & (F.col("so_far") - F.col("n") <= 1)).cast("long")
    by_load = rows.groupBy("load_month", "table_name").agg(
        F.sum("n").alias("new_rows"), F.sum(F.when(F.col("start").isNull(), F.col("n")).otherwise(0)).alias("no_start"),
        F.sum(F.when(~energy | F.col("start").isNotNull(), fails).otherwise(0)).alias("repeated"))
    tests = F.explode(F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(test).alias("test")) for t, test in TESTS)))
    each = by_load.select("load_month").distinct().select("load_month", tests.alias("t")).select("load_month", "t.*")
    found = each.join(by_load, ["load_month", "table_name"], "left").select(
        "load_month", "table_name", "test", F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
        F.coalesce(F.when(F.col("test") == "not_null", F.col("no_start")).otherwise(F.col("repeated")), F.lit(0)).alias("new_failures"))
    write_partitioned(counts, keys, ["load_month"], ["table_name", "start"])
    found.coalesce(1).write.mode("append").parquet(reports)
    return _report(spark.read.parquet(reports))


def _report(found: DataFrame) -> DataFrame:
    """Adds the failures over all loads up to each one."""
    so_far = Window.partitionBy("table_name", "test").orderBy("load_month")
    return found.select("load_month", "table_name", "test", "new_rows", F.sum("new_failures").over(so_far).alias("failures"), "new_failures")


def key_test_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key tests after every monthly load: its rows, the failures up to then, and those that came with it."""
    raw = {name: read_table(spark, tables_dir, name) for name in (*ENERGY_RAW_TABLES, *WEATHER_RAW_TABLES)}
    return check_new_loads(spark, raw, new_run_folder(spark, "key-history"))


_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, area AS owner, Datum_von AS start, loaded_at FROM {t}" for t in ENERGY_RAW_TABLES]
    + [f"SELECT '{t}', location_id::VARCHAR, date, loaded_at FROM {t}" for t in WEATHER_RAW_TABLES])
_TESTS_SQL = ", ".join(f"('{t}', '{test}')" for t, test in TESTS)
#: For each load, the full tests over all rows loaded up to the end of its month.
KEY_TEST_HISTORY_SQL = f"""
WITH keys AS (SELECT table_name, owner, start, date_trunc('month', loaded_at)::DATE AS load_month FROM ({_KEYS_SQL}) WHERE loaded_at IS NOT NULL),
loads AS (SELECT DISTINCT load_month FROM keys),
repeated AS (SELECT l.load_month, table_name, owner, start FROM loads l JOIN keys k ON k.load_month <= l.load_month
  WHERE start IS NOT NULL OR table_name LIKE '%weather' GROUP BY ALL HAVING count(*) > 1),
failed AS (SELECT load_month, table_name, 'repeated' AS kind, count(*) AS failures FROM repeated GROUP BY ALL
  UNION ALL SELECT l.load_month, table_name, 'not_null', count(*) FROM loads l JOIN keys k ON k.load_month <= l.load_month WHERE start IS NULL GROUP BY ALL),
sizes AS (SELECT load_month, table_name, count(*) AS new_rows FROM keys GROUP BY ALL),
history AS (SELECT l.load_month, t.table_name, t.test, coalesce(s.new_rows, 0) AS new_rows, coalesce(f.failures, 0) AS failures
  FROM loads l CROSS JOIN (VALUES {_TESTS_SQL}) t(table_name, test) LEFT JOIN sizes s USING (load_month, table_name)
  LEFT JOIN failed f ON f.load_month = l.load_month AND f.table_name = t.table_name AND (f.kind = 'not_null') = (t.test = 'not_null'))
SELECT *, failures - coalesce(lag(failures) OVER (PARTITION BY table_name, test ORDER BY load_month), 0) AS new_failures FROM history"""
