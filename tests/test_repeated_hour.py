"""Lines of the repeated autumn hour placed by other downloads; all files here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattline.plans import repeated_hour
from wattline.plans.feeds import CONSUMPTION
from wattline.sources.energy_csv import localized_lines
from wattline.sources.raw_tables import read_table

HEAD = "Datum von;Datum bis;" + ";".join(f"{name} [MWh] Originalauflösungen" for name in ("Netzlast", "Netzlast inkl. Pumpspeicher", "Residuallast"))
WINTER = dt.datetime(2024, 10, 27, 1)


def lines_of(name, *values, head=HEAD):
    path = f"landing/energy/actual_consumption/area=ZN-1/2024-10-27_2024-10-27.{name}.csv"
    return [(path, 1, head)] + [(path, k + 2, f"27.10.2024  {at};27.10.2024  03:00;{v}") for k, (at, v) in enumerate(values)]


@pytest.fixture
def found(spark):
    full = lines_of("full", ("02:00", "1,5;2;3"), ("02:30", "4;5;6"), ("02:00", "7;8;9"), ("02:30", "4;5;6"))
    swapped = HEAD.split(";")
    revised = lines_of("revised", ("02:00", "0;0;0"), ("02:00", "8;7;1"), head=";".join([*swapped[:2], swapped[3], swapped[2], swapped[4]]))
    cut = lines_of("cut", ("02:00", "7;8;5"), ("02:30", "4;5;6"))
    half = lines_of("half", ("02:00", "7;1;-")) + lines_of("none", ("02:00", "-;-;-"))
    rows = [*full, *revised, *cut, *half, cut[1]]
    files = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return repeated_hour.repeated_hour_lines({"energy_files": files, "clock_change_files": files.where("file_name LIKE '%.cut.%'")})


def test_cut_files_take_the_start_of_complete_ones(spark, found):
    placed = repeated_hour.placed_by_other_files(found).withColumn("utc", F.date_format("utc_from", "yyyy-MM-dd HH:mm"))
    got = {(r["table_name"], r["file_name"].split(".")[1], r["line_no"]): (r["utc"], r["matched_files"]) for r in placed.collect()}
    winter = WINTER.strftime("%Y-%m-%d %H:%M")
    cut = {(t, "cut", 2): (winter, 2) for t in ("energy_files", "clock_change_files")} | {(t, "cut", 3): (None, 1) for t in ("energy_files", "clock_change_files")}
    assert got == cut | {("energy_files", "half", 2): (None, 0), ("energy_files", "none", 2): (None, 0)}

    schema = "area string, Datum_von timestamp, Datum_bis timestamp, " + ", ".join(f"{c} double" for c in CONSUMPTION.raw_columns) + ", loaded_at timestamp"
    raw = spark.createDataFrame([("ZN-1", None, None, 7.0, 8.0, 5.0, WINTER), ("ZN-1", None, None, 4.0, 5.0, 6.0, WINTER), ("ZN-2", None, None, 7.0, 8.0, 5.0, WINTER)], schema)
    full = repeated_hour.rows_with_found_starts(raw, CONSUMPTION, found, placed.drop("utc")).collect()
    assert [(r["area"], r["Datum_von"].timestamp(), r["Netzlast_MWh_Originalaufloesungen"]) for r in full] == [("ZN-1", WINTER.replace(tzinfo=dt.timezone.utc).timestamp(), 7.0)]


def test_exactly_the_unplaced_lines_come_back(spark, data_root):
    folder = str(data_root / "sf0.001")
    got = repeated_hour.place_repeated_hour(spark, folder)
    expected = localized_lines(read_table(spark, folder, "energy_files").distinct()).where("utc_from IS NULL AND NOT names_collide")
    assert sorted(map(tuple, got.where("table_name = 'energy_files'").select("file_name", "line_no").collect())) == sorted(map(tuple, expected.select("file_name", "line_no").collect()))
    assert got.where("utc_from IS NOT NULL").count() > 0
