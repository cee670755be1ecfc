"""Finds the UTC start of lines from the repeated autumn hour by comparing downloads of the same day.

A file that is cut inside that hour, or holds it out of order, doesn't tell which of the two hours its lines belong to.  Another
download of the same feed, area and day often does: its line with mostly the same values is the same quarter hour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import BERLIN, UTC
from wattline.plans.feeds import ENERGY_FEEDS, EnergyFeed
from wattline.session import materialize, new_run_folder
from wattline.sources.energy_csv import localize_lines, long_values, valid_lines
from wattline.sources.raw_tables import read_table

LINE = ["file_id", "line_no", "local_from"]
DAY = ["feed", "area", "local_from"]


def repeated_hour_lines(sources: dict[str, DataFrame], zone: str = BERLIN) -> DataFrame:
    """Valid lines of the repeated hour from all ``sources`` with their UTC start, if their file tells it.

    ``sources`` holds landed lines by table name; equal file names in two tables are two files.  Repeated lines count once, and
    files whose labels clean to the same name are left out.
    """
    first = F.convert_timezone(F.lit(zone), F.lit(UTC), F.col("local_from"))
    both = [F.convert_timezone(F.lit(UTC), F.lit(zone), at) == F.col("local_from") for at in (first, first + F.expr("INTERVAL 1 HOUR"))]
    parts = [valid_lines(lines).where(both[0] & both[1] & ~F.col("names_collide")).withColumn("table_name", F.lit(name)) for name, lines in sources.items()]
    lines = reduce(DataFrame.unionByName, parts).distinct()
    return localize_lines(lines.withColumn("file_id", F.concat_ws("\n", "table_name", "file_name")), zone, "file_id")


def placed_by_other_files(lines: DataFrame) -> DataFrame:
    """The lines without a UTC start, with the one that other files give and the number of files that match.

    A placed line of another file matches if more than half of the line's own values equal its values of the same column.
    The start stays NULL if matches differ in it, or if there are none.  Lines placed here place no further ones.
    """
    values = long_values(lines, "file_id", "line_no", *DAY, "utc_from").where("value IS NOT NULL")
    open_lines = lines.where("utc_from IS NULL").select("table_name", "file_name", *LINE)
    own = values.where("utc_from IS NULL").drop("utc_from")
    size = own.groupBy(*LINE).agg(F.count("*").alias("n_values"))
    other = values.where("utc_from IS NOT NULL").select(*DAY, "column_name", "value", F.col("file_id").alias("other_file"), F.col("line_no").alias("other_line"), "utc_from")
    # Lines meet only where they share a value, so unlike lines make no pairs.
    shared = own.join(other, [*DAY, "column_name", "value"]).where("file_id != other_file")
    equal = shared.groupBy(*LINE, "other_file", "other_line", "utc_from").agg(F.count("*").alias("n_equal"))
    matches = equal.join(size, LINE).where("2 * n_equal > n_values")
    found = matches.groupBy(*LINE).agg(F.min("utc_from").alias("low"), F.max("utc_from").alias("high"), F.countDistinct("other_file").alias("n_files"))
    return open_lines.join(found, LINE, "left").select(
        "table_name", "file_name", "line_no", "local_from", F.when(F.col("low") == F.col("high"), F.col("low")).alias("utc_from"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("matched_files"))


def rows_with_found_starts(raw: DataFrame, feed: EnergyFeed, lines: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of a raw table that were loaded without a start and now have one.

    A raw row doesn't name its file, so it takes the start of the lines with its area and exactly its values, if all of them have the same.
    """
    named = F.map_from_arrays("measure_names", "values")
    keys = ["area", *feed.raw_columns]
    found = lines.where((F.col("feed") == feed.table) & F.col("utc_from").isNull()).drop("utc_from").join(placed, ["table_name", "file_name", "line_no", "local_from"])
    found = found.select("area", *(named[c].cast("double").alias(c) for c in feed.raw_columns), "utc_from")
    start = F.when((F.min("utc_from") == F.max("utc_from")) & (F.count("utc_from") == F.count("*")), F.min("utc_from"))
    found = found.groupBy(*keys).agg(start.alias("start")).where("start IS NOT NULL").alias("found")
    same = reduce(lambda a, b: a & b, (F.col(f"raw.{c}").eqNullSafe(F.col(f"found.{c}")) for c in keys))
    rows = raw.where("Datum_von IS NULL").alias("raw").join(found, same).select("raw.*", "start")
    return rows.withColumns({"Datum_von": F.col("start"), "Datum_bis": F.col("start") + F.expr("INTERVAL 15 MINUTES")}).drop("start")


def place_repeated_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unplaced lines of the repeated hour with the start that other downloads give.

    The raw rows that can be completed are written to ``completed/<table>`` in a run folder.
    """
    lines = materialize(repeated_hour_lines({name: read_table(spark, tables_dir, name) for name in ("energy_files", "clock_change_files")}))
    placed = materialize(placed_by_other_files(lines))
    folder = new_run_folder(spark, "repeated-hour")
    for feed in ENERGY_FEEDS:
        rows_with_found_starts(read_table(spark, tables_dir, feed.table), feed, lines, placed).write.parquet(f"{folder}/completed/{feed.table}")
    return placed
