"""Refreshes after a load against a full rebuild, and the episodes of a series."""

import datetime as dt

from pyspark.sql import functions as F

from wattline.operators.episodes import episodes
from wattline.plans import energy_load, weather, wide
from wattline.sources.raw_tables import read_table


def test_episodes_end_at_gaps_and_join_over_block_edges(spark):
    week = 7 * 24
    hours = {"a": [0, 1, 2, 4, *range(week - 2, 2 * week + 3)], "b": [5]}
    rows = [(k, 3600 * h) for k, hs in hours.items() for h in hs]
    series = spark.createDataFrame(rows, "k string, s long").select("k", F.timestamp_seconds("s").alias("t"))
    found = episodes(series, ["k"], "t", 3600).select("k", F.unix_seconds("first") / 3600, F.unix_seconds("last") / 3600, "slots")
    assert sorted(map(tuple, found.collect())) == [("a", 0, 2, 3), ("a", 4, 4, 1), ("a", week - 2, 2 * week + 2, week + 5), ("b", 5, 5, 1)]


def test_refreshed_wide_table_equals_a_rebuild(spark, data_root, tmp_path):
    raw = {name: read_table(spark, str(data_root / "sf0.001"), name) for name in wide.WIDE_INPUTS}
    late = F.col("loaded_at") >= F.lit(dt.datetime(2024, 10, 22, tzinfo=dt.timezone.utc))
    path = str(tmp_path / "wide")
    before = wide.wide_table_from({name: rows.where(~late) for name, rows in raw.items()})
    wide.write_wide_table(before, path)
    new = {name: rows.where(late) for name, rows in raw.items()}
    changes = wide.refresh_wide_table(spark, path, raw, new, str(tmp_path / "staging"))
    rebuilt = wide.wide_table_from(raw)
    stored = wide.read_wide_table(spark, path).select(rebuilt.columns)
    assert stored.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(stored).isEmpty()
    assert changes.where("change = 'changed'").count() > 0 and changes.where("change = 'added'").count() > 90
    assert wide.refresh_wide_table(spark, path, raw, {name: rows.limit(0) for name, rows in raw.items()}, str(tmp_path / "staging")).isEmpty()


def test_small_day_partitions_are_written_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "weather")
    slots = spark.range(40).select(F.timestamp_seconds(F.col("id") * 86400).alias("timestamp_15min"), "id")
    weather.write_weather_table(slots, path)
    writers = spark.read.parquet(path).select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).distinct()
    assert writers.count() > 1 and weather.read_weather_table(spark, path).exceptAll(slots).isEmpty()


def test_a_load_stores_the_rejects_of_its_lines(spark, data_root, tmp_path):
    lines = read_table(spark, str(data_root / "sf0.001"), "energy_files")
    # made up for the test: a line that is cut short, one without a time, and one of a file without a header
    name = lines.where("line_no = 1").first()["file_name"]
    bad = spark.createDataFrame([(name, 900001, "1;2"), (name, 900002, ""), ("landing/energy/x/area=A/y.csv", 2, "1;2")],
                                "file_name string, line_no long, line string")
    lines = lines.unionByName(bad.select(*[F.col(f.name).cast(f.dataType) for f in lines.schema]))
    energy_load.store_lines(spark, lines, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "quarantine" / "energy_lines")).drop("quarantined_at")
    expected = energy_load.quarantine(lines)
    assert stored.count() >= 3 and stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
