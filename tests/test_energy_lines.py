import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame

from wattline.operators.tables import stage_by
from wattline.plans import energy_load, nightly
from wattline.sources import energy_csv
from wattline.sources.raw_tables import read_table

HEADER = "﻿Datum von;Datum bis;Netzlast [MWh] Originalauflösungen\r"
FILE = "landing/energy/actual_consumption/area=DE-LU/2024-10-27_2024-10-27.csv"


def lines(spark, rows, file_name=FILE):
    data = [(file_name, 1, HEADER)] + [(file_name, i + 2, r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def utc(*args):
    return dt.datetime(*args)


def test_autumn_hour_resolved_by_file_order(spark):
    starts = ["01:45", "02:00", "02:45", "02:00", "02:45", "03:00"]
    df = lines(spark, [f"27.10.2024  {s};27.10.2024  {s};1.000,5\r" for s in starts])
    got = energy_csv.localized_lines(df).orderBy("line_no").select("utc_from").collect()
    assert [r[0] for r in got] == [utc(2024, 10, 26, 23, 45), utc(2024, 10, 27, 0, 0),
                                   utc(2024, 10, 27, 0, 45), utc(2024, 10, 27, 1, 0),
                                   utc(2024, 10, 27, 1, 45), utc(2024, 10, 27, 2, 0)]


def test_autumn_hour_without_repeat_is_unplaced(spark):
    df = lines(spark, ["27.10.2024 02:00;27.10.2024 02:15;1,0", "27.10.2024 02:15;27.10.2024 02:30;1,0"])
    assert [r[0] for r in energy_csv.localized_lines(df).select("utc_from").collect()] == [None, None]
    reasons = {r["reason"] for r in energy_csv.rejected_lines(df).collect()}
    assert reasons == {"unplaced"}


def test_spring_gap_moves_forward(spark):
    df = lines(spark, ["31.03.2024 02:30;31.03.2024 02:45;1,0"],
               "landing/energy/actual_consumption/area=DE-LU/2024-03-31_2024-03-31.csv")
    row = energy_csv.localized_lines(df).first()
    assert row["utc_from"] == utc(2024, 3, 31, 1, 0) and row["utc_to"] == utc(2024, 3, 31, 1, 15)


def test_rejections_and_values(spark):
    # made-up landed lines: a truncated line, an error text, an empty line and a bad date
    df = lines(spark, ["01.01.2024  00:00;01.01.2024  00:15;1.234,56", "01.01.2024  00:15",
                       "Fehler: Daten nicht verfügbar", "\r", "32.01.2024 00:00;01.01.2024 00:15;1,0",
                       "01.01.2024 00:30;01.01.2024 00:45;-"])
    rejected = {r["line_no"]: r["reason"] for r in energy_csv.rejected_lines(df).collect()}
    assert rejected == {3: "field_count", 4: "field_count", 5: "empty", 6: "bad_time"}
    values = {r["line_no"]: r["value"] for r in energy_csv.scan_locale_csv(df).collect()}
    assert values == {2: 1234.56, 7: None}


def test_stored_lines_are_placed_and_rejected_without_parsing_again(spark, tmp_path):
    # made-up landed lines: a repeated hour, one that can't be placed, bad lines, a missing text and a line that comes twice
    good = "27.10.2024 {0};27.10.2024 {0};1.000,5"
    repeated = [good.format(t) for t in ("02:00", "02:45", "02:00", "02:45", "03:00", "03:00")] + [None, "", "1;2", "x;y;1,0"]
    other = FILE.replace("DE-LU", "AT")
    df = lines(spark, repeated).unionByName(lines(spark, [good.format("02:15"), good.format("04:00")], other))
    df = df.unionByName(df.where("line_no = 4"))
    checked = stage_by(energy_csv.checked_lines(df), str(tmp_path / "checked"), [])
    for of in (energy_csv.localized_lines, energy_csv.rejected_lines, energy_load.parsed_lines):
        plain, stored = of(df), of(df, checked=checked)
        assert sorted(map(repr, stored.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))
        parses = [" split(" in x._jdf.queryExecution().optimizedPlan().toString() for x in (plain, stored)]
        assert parses == [True, False]


def test_keyed_append_is_idempotent(spark, tmp_path):
    df = lines(spark, ["01.01.2024  00:00;01.01.2024  00:15;1,0", "01.01.2024  00:15;01.01.2024  00:30;2,0"])
    target = str(tmp_path / "actual_consumption")
    first = energy_load.append_consumption_keyed(spark, df, None, target)
    assert first.count() == 2
    again = energy_load.append_consumption_keyed(spark, df, spark.read.parquet(target), target)
    assert again.count() == 0


def test_colliding_header_rejects_file(spark, tmp_path):
    # made-up header whose two labels clean to the same column name
    bad = "landing/energy/actual_consumption/area=DE-LU/2024-01-01_2024-01-01.csv"
    data = [(bad, 1, "Datum von;Datum bis;Last (MWh);Last [MWh]"),
            (bad, 2, "01.01.2024 00:00;01.01.2024 00:15;1,0;2,0")]
    df = spark.createDataFrame(data, "file_name string, line_no bigint, line string")
    names = {r["label"]: r["collides"] for r in energy_csv.header_identifiers(df).collect()}
    assert names["Last (MWh)"] and names["Last [MWh]"] and not names["Datum von"]
    loaded = energy_load.load_lines(spark, df, str(tmp_path / "out"))
    assert loaded.count() == 0
    kept = spark.read.parquet(str(tmp_path / "out/quarantine/energy_lines")).collect()
    assert [(r["line_no"], r["reason"]) for r in kept] == [(2, "column_collision")]


def test_file_without_header_is_quarantined(spark):
    # made-up file that lost its first line
    df = lines(spark, ["01.01.2024 00:00;01.01.2024 00:15;1,0", "short"]).where("line_no > 1")
    assert {(r["line_no"], r["reason"]) for r in energy_load.quarantine(df).collect()} == {(2, "no_header"), (3, "no_header")}


def test_landing_copies_of_earlier_loads_stay(spark, tmp_path):
    row = "27.10.2024 12:00;27.10.2024 12:15;{},0"
    prices = "landing/energy/market_prices_whole_sale/area=DE-LU/2024-10-27_2024-10-27.csv"
    price_lines = [(prices, 1, "Datum von;Datum bis;Polen [€/MWh]"), (prices, 2, row.format(7))]
    first = lines(spark, [row.format(1)]).union(spark.createDataFrame(price_lines))
    again = lines(spark, [row.format(2)], FILE.replace(".csv", ".daily.csv"))
    for landed in (first, again):
        energy_load.load_lines(spark, landed, str(tmp_path / "out"))
    stored = spark.read.option("mergeSchema", "true").parquet(str(tmp_path / "out/landing/energy"))
    value = energy_load.F.coalesce("Netzlast_MWh_Originalaufloesungen", "Polen_MWh")
    assert sorted(r[0] for r in stored.select(value).collect()) == [1.0, 2.0, 7.0]


def test_backfill_reports_a_failing_piece_and_loads_the_others(spark, tmp_path, monkeypatch):
    landed = [lines(spark, [f"01.02.{year} 12:00;01.02.{year} 12:15;1,0"], FILE.replace("DE-LU", area).replace("2024", year))
              for area in ("AT", "DE-LU", "PL") for year in ("2022", "2023")]
    append = energy_load.tables.append

    def refuse_one_piece(df, path, *partition_cols):
        if "/raw/" in path and df.where("area = 'DE-LU' AND year(Datum_von) = 2023").count():
            raise OSError("no space left")
        append(df, path, *partition_cols)

    monkeypatch.setattr(energy_load.tables, "append", refuse_one_piece)
    out = str(tmp_path / "out")
    assert energy_load.backfill_lines(spark, reduce(DataFrame.union, landed), out).count() == 6
    log = {(r["area"], r["year"]): (r["status"], r["error"]) for r in spark.read.parquet(f"{out}/backfill_log").collect()}
    assert log.pop(("DE-LU", 2023)) == ("failed", "no space left")
    assert len(log) == 5 and set(log.values()) == {("loaded", None)}
    loaded = spark.read.parquet(f"{out}/raw/actual_consumption").selectExpr("area", "year(Datum_von)").collect()
    assert sorted(map(tuple, loaded)) == sorted(log)


def test_range_load_keeps_lines_of_unusable_files(spark, tmp_path):
    # made-up files that lost their first line; only one names the loaded day
    bad = [lines(spark, ["27.10.2024 12:00;27.10.2024 12:15;1,0"], FILE.replace("2024-10-27", day)).where("line_no > 1")
           for day in ("2024-10-27", "2024-10-28")]
    day = dt.date(2024, 10, 27)
    loaded = energy_load.load_range(spark, bad[0].union(bad[1]), "actual_consumption", day, day, str(tmp_path))
    assert loaded.count() == 0
    kept = spark.read.parquet(str(tmp_path / "quarantine/energy_lines")).collect()
    assert [(r["file_name"], r["reason"]) for r in kept] == [(FILE, "no_header")]


def test_warehouse_loads_each_input_once(spark, sf001, tmp_path):
    responses, requests, points = (read_table(spark, sf001, f"weather_{name}") for name in ("responses", "requests", "points"))
    few = responses.orderBy("request_id", "location_index").limit(2)
    out, now = str(tmp_path), dt.datetime(2024, 10, 28, tzinfo=dt.timezone.utc)
    first = lines(spark, ["27.10.2024 12:00;27.10.2024 12:15;1,0"])
    later = lines(spark, ["28.10.2024 12:00;28.10.2024 12:15;2,0"], FILE.replace("2024-10-27", "2024-10-28"))

    def rows():
        return [spark.read.parquet(f"{out}/raw/{name}").count() for name in ("actual_consumption", "historical_weather")]

    assert nightly.load_new_inputs(spark, first, few, requests, points, out, now) == (1, 2)
    once = rows()
    assert once[0] == 1
    assert nightly.load_new_inputs(spark, first, few, requests, points, out, now) == (0, 0)
    assert rows() == once
    assert nightly.load_new_inputs(spark, first.union(later), few, requests, points, out, now) == (1, 0)
    assert rows() == [2, once[1]]
