"""Key tests by load against full tests over everything loaded so far."""

import datetime as dt
from functools import partial

import duckdb
from pyspark.sql import functions as F

from wattline.plans import key_history
from wattline.sources.raw_tables import ENERGY_RAW_TABLES, WEATHER_RAW_TABLES, read_table

COLUMNS = "load_month, table_name, test, new_rows, failures, new_failures"
TABLES = (*ENERGY_RAW_TABLES, *WEATHER_RAW_TABLES)


def rows_of(history):
    return sorted(map(tuple, history.selectExpr(*COLUMNS.split(", ")).collect()))


def test_history_equals_full_tests_after_each_load(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        expected = sorted(db.execute(f"SELECT {COLUMNS} FROM ({key_history.KEY_TEST_HISTORY_SQL})").fetchall())
    assert rows_of(key_history.key_test_history(spark, folder)) == expected

    raw = {name: read_table(spark, folder, name) for name in TABLES}
    months = sorted({r[0] for r in expected})
    store = str(tmp_path / "history")
    for month in (months[len(months) // 2], months[-1], months[-1]):
        end = (month + dt.timedelta(days=32)).replace(day=1)
        so_far = {name: rows.where(F.col("loaded_at") < F.lit(dt.datetime(end.year, end.month, 1, tzinfo=dt.timezone.utc))) for name, rows in raw.items()}
        found = rows_of(key_history.check_new_loads(spark, so_far, store))
        assert found == [r for r in expected if r[0] <= month]


def test_a_key_fails_once_when_it_first_repeats(spark, tmp_path):
    at = partial(dt.datetime, tzinfo=dt.timezone.utc)
    start = at(2024, 1, 1)
    rows = [("A", start, at(2024, 2, 3)), ("A", start, at(2024, 3, 31, 23)), ("A", start, at(2024, 4, 1)), ("A", None, at(2024, 4, 2)), (None, start, at(2024, 4, 2))]
    name = ENERGY_RAW_TABLES[0]
    raw = {name: spark.createDataFrame(rows, "area string, Datum_von timestamp, loaded_at timestamp")}
    found = {r[:1] + r[2:] for r in rows_of(key_history.check_new_loads(spark, raw, str(tmp_path))) if r[1] == name}
    feb, march, april = (dt.date(2024, m, 1) for m in (2, 3, 4))
    assert found == {(feb, "not_null", 1, 0, 0), (march, "not_null", 1, 0, 0), (april, "not_null", 3, 1, 1),
                     (feb, "unique", 1, 0, 0), (march, "unique", 1, 1, 1), (april, "unique", 3, 1, 0)}
