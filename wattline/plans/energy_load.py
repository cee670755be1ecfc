"""Load landed energy files into the raw feed tables.

The job parses every landed line once (header join, validation, numbers, UTC
placement), stores the parsed lines in the run's folder to cut the lineage, and
derives everything else from that stored copy: the wide rows appended to each
feed's raw table, the quarantined lines, the landing Parquet copies and the
long-form rows the job returns.
"""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import BERLIN, add_seconds, local_midnight, utc_literal
from wattline.operators import tables
from wattline.plans.feeds import CONSUMPTION, ENERGY_FEEDS
from wattline.session import materialize, new_run_folder
from wattline.sources import energy_csv
from wattline.sources.raw_tables import read_table

LONG_COLUMNS = ("feed", "area", "file_name", "line_no", "Datum_von", "Datum_bis",
                "column_name", "value")


def parsed_lines(lines: DataFrame, zone: str = BERLIN, checked: DataFrame | None = None) -> DataFrame:
    """Valid lines placed on UTC, with ``Datum_von``/``Datum_bis`` and a measure map.

    ``checked`` may give the result of :func:`energy_csv.checked_lines`, if it is stored.
    """
    return _parsed(energy_csv.localized_lines(lines, zone, checked))


def _parsed(placed: DataFrame) -> DataFrame:
    return placed.select(
        "feed", "area", "file_name", "file_year", "line_no", "local_from", "names_collide",
        F.col("utc_from").alias("Datum_von"),
        F.col("utc_to").alias("Datum_bis"),
        "measure_labels", "measure_names", "values",
    )


def loadable(parsed: DataFrame) -> DataFrame:
    """Lines of files whose header cleans to distinct column names."""
    return parsed.where(~F.col("names_collide"))


def long_rows(parsed: DataFrame) -> DataFrame:
    """One row per loaded line and measure column."""
    return energy_csv.long_values(parsed, "feed", "area", "file_name", "line_no", "Datum_von",
                                  "Datum_bis").select(*LONG_COLUMNS)


def measure_value(name: str) -> Column:
    """The value of the measure column ``name`` of a parsed line, NULL when its file lacks it."""
    return F.try_element_at(F.map_from_arrays("measure_names", "values"), F.lit(name))


def feed_columns(parsed: DataFrame) -> dict[str, list[str]]:
    """Measure columns per feed, in first-seen header order.

    Collected from the distinct headers only, so the driver receives a handful of
    names, not data.
    """
    heads = (parsed.select("feed", F.posexplode("measure_names").alias("pos", "name"))
             .groupBy("feed", "name").agg(F.min("pos").alias("pos")))
    columns: dict[str, list[tuple[int, str]]] = {}
    for row in heads.collect():
        columns.setdefault(row["feed"], []).append((row["pos"], row["name"]))
    return {feed: [n for _, n in sorted(cols)] for feed, cols in columns.items()}


def wide_rows(parsed: DataFrame, feed: str, columns: list[str], loaded_at: Column) -> DataFrame:
    """One raw-table row per line of ``feed``: area, interval, measures, load time."""
    return (parsed.where(F.col("feed") == F.lit(feed))
            .select("area", "Datum_von", "Datum_bis",
                    *[measure_value(c).alias(c) for c in columns],
                    loaded_at.alias("loaded_at")))


def landing_rows(parsed: DataFrame, columns: dict[str, list[str]], *keep: str | Column) -> DataFrame:
    """``keep`` and one column per measure of every known feed, so that the copies of all loads share one layout.

    Measures that only these files have come last.
    """
    names = dict.fromkeys(chain(*[f.raw_columns for f in ENERGY_FEEDS], *columns.values()))
    return parsed.select(*keep, *[measure_value(c).alias(c) for c in names])


def quarantine(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Lines that a load leaves out or cannot place, each under one reason; whole files come first.

    ``rejected`` may give the result of :func:`energy_csv.rejected_lines`, if it is known.
    """
    unreadable = energy_csv.unreadable_files(lines)
    others = (energy_csv.rejected_lines(lines) if rejected is None else rejected).join(unreadable.select("file_name").distinct(), "file_name", "left_anti")
    return unreadable.unionByName(others)


def store_rejects(lines: DataFrame, out_root: str, loaded_at: dt.datetime, rejected: DataFrame | None = None) -> None:
    """Append what a load of ``lines`` leaves out to ``<out_root>/quarantine/energy_lines``."""
    tables.append(quarantine(lines, rejected).withColumn("quarantined_at", utc_literal(loaded_at)),
                  f"{out_root}/quarantine/energy_lines")


def file_range(file_name: Column) -> Column:
    """``<first>_<last>`` day range named by a landed file."""
    return F.regexp_extract(file_name, r"/(\d{4}-\d{2}-\d{2}_\d{4}-\d{2}-\d{2})[^/]*$", 1)


def store_lines(spark: SparkSession, lines: DataFrame, out_root: str,
                loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load landed lines: append raw rows, quarantine bad lines, write landing copies.

    ``out_root`` holds ``raw/<feed>`` (appended, columns merged on read),
    ``quarantine/energy_lines`` and ``landing/energy`` (partitioned by feed, area,
    file date range and file, so a later download of the same days replaces nothing).
    Returns the parsed lines that gave a raw row each.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamp = utc_literal(loaded_at)
    # placing lines on UTC and listing the rejects go over all lines several times, so these are parsed and stored first
    checked = tables.stage_by(energy_csv.checked_lines(lines), f"{out_root}/staging/checked_lines", [])
    placed = energy_csv.localize_lines(checked.where("reason IS NULL"))
    parsed = tables.stage_by(_parsed(placed), f"{out_root}/staging/parsed_lines", ["feed"], spread=None)
    accepted = loadable(parsed)
    store_rejects(lines, out_root, loaded_at, energy_csv.rejected_of(checked, placed))

    columns = feed_columns(accepted)
    for feed, names in columns.items():
        tables.append(wide_rows(accepted, feed, names, stamp), f"{out_root}/raw/{feed}")
    landing = landing_rows(
        accepted, columns, "feed", "area", file_range(F.col("file_name")).alias("file_range"),
        F.substring_index("file_name", "/", -1).alias("file"), "file_name", "line_no", "Datum_von", "Datum_bis")
    tables.write_partitioned(landing, f"{out_root}/landing/energy",
                             ["feed", "area", "file_range", "file"], ["line_no"])
    return accepted


def load_lines(spark: SparkSession, lines: DataFrame, out_root: str,
               loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load landed lines (see :func:`store_lines`); returns the appended values in long form."""
    return long_rows(store_lines(spark, lines, out_root, loaded_at))


def load_energy_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed energy file; returns the appended values in long form."""
    lines = read_table(spark, tables_dir, "energy_files")
    return load_lines(spark, lines, new_run_folder(spark, "energy-load"))


# Landing copies partitioned by local day ------------------------------------------------------

def write_landing_by_day(spark: SparkSession, lines: DataFrame, landing_path: str,
                         checked: DataFrame | None = None) -> DataFrame:
    """Write parsed lines as Parquet partitioned by feed, area and local day.

    A rerun replaces only the partitions it writes.  Returns one row per written
    partition with its number of lines and contributing files.  ``checked`` is that of :func:`parsed_lines`.
    """
    parsed = materialize(loadable(parsed_lines(lines, checked=checked))
                         .withColumn("local_date", F.to_date("local_from")))
    rows = landing_rows(parsed, feed_columns(parsed), "feed", "area", "local_date", "file_name", "line_no",
                        "local_from", "Datum_von", "Datum_bis")
    tables.write_partitioned(rows, landing_path, ["feed", "area", "local_date"],
                             ["local_from", "file_name", "line_no"])
    return (parsed.groupBy("feed", "area", "local_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("file_name").alias("files")))


def write_landing_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing copies of all parsed lines by feed, area and local day."""
    lines = read_table(spark, tables_dir, "energy_files")
    run = new_run_folder(spark, "energy-landing")
    # the rejects and the copies both place the lines on UTC, which goes over them twice, so they are parsed and stored first
    checked = tables.stage_by(energy_csv.checked_lines(lines), f"{run}/staging/checked_lines", [])
    store_rejects(lines, run, dt.datetime.now(dt.timezone.utc), energy_csv.rejected_lines(lines, checked=checked))
    return write_landing_by_day(spark, lines, f"{run}/landing/energy_by_day", checked)


# Keyed append ----------------------------------------------------------------------------------

def of_feed(feed: str) -> Column:
    """Whether a line comes from a landed file of ``feed``."""
    return F.col("file_name").startswith(f"landing/energy/{feed}/")


def new_consumption_rows(parsed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Placed consumption lines whose (area, start) the raw table does not hold yet.

    Among new lines sharing a key, the one with the smallest (file, line) wins.
    """
    rows = parsed.where((F.col("feed") == F.lit(CONSUMPTION.table)) & F.col("Datum_von").isNotNull())
    fresh = tables.new_keys_only(rows, existing, ["area", "Datum_von"])
    first = (fresh.groupBy("area", "Datum_von")
             .agg(F.min(F.struct("file_name", "line_no", "measure_names", "values")).alias("_r")))
    return first.select(
        "area", "Datum_von",
        add_seconds(F.col("Datum_von"), 900).alias("Datum_bis"),
        *[F.try_element_at(F.map_from_arrays("_r.measure_names", "_r.values"), F.lit(c)).alias(c)
          for c in CONSUMPTION.raw_columns])


def append_consumption_keyed(spark: SparkSession, lines: DataFrame, existing: DataFrame | None,
                             table_path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Append new consumption keys to ``table_path``; reruns append nothing."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    appended = materialize(new_consumption_rows(loadable(parsed_lines(lines)), existing))
    tables.append(appended.withColumn("loaded_at", utc_literal(loaded_at)), table_path)
    return appended


def append_raw_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landed consumption lines whose keys the raw consumption table lacks."""
    lines = read_table(spark, tables_dir, "energy_files")
    existing = read_table(spark, tables_dir, CONSUMPTION.table)
    run = new_run_folder(spark, "consumption-append")
    store_rejects(lines.where(of_feed(CONSUMPTION.table)), run, dt.datetime.now(dt.timezone.utc))
    return append_consumption_keyed(spark, lines, existing, f"{run}/raw/{CONSUMPTION.table}")


# Backfill by calendar year ---------------------------------------------------------------------

def year_pieces(lines: DataFrame, zone: str = BERLIN) -> DataFrame:
    """Loaded, rejected and unplaced line counts per (feed, area, year)."""
    classified = energy_csv.classified_lines(lines).where(F.col("text") != "")
    year = F.coalesce(F.year("local_from"), F.col("file_year"))
    counted = classified.select("file_name", "line_no", "feed", "area", year.alias("year"),
                                F.col("reason").isNull().alias("_valid"))
    placed = (energy_csv.localize_lines(energy_csv.valid_lines(lines), zone)
              .select("file_name", "line_no", F.col("utc_from").isNull().alias("_unplaced")))
    joined = counted.join(placed, on=["file_name", "line_no"], how="left")
    return (joined.groupBy("feed", "area", "year")
            .agg(F.sum(F.col("_valid").cast("long")).alias("loaded"),
                 F.sum((~F.col("_valid")).cast("long")).alias("rejected"),
                 F.sum(F.coalesce(F.col("_unplaced"), F.lit(False)).cast("long")).alias("unplaced"))
            .select("feed", "area", F.col("year").cast("int").alias("year"),
                    "loaded", "rejected", "unplaced"))


def backfill_lines(spark: SparkSession, lines: DataFrame, out_root: str,
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load all (feed, area, year) pieces; a failing piece does not stop the rest.

    One Spark job appends all pieces of a feed.  Only if it fails are the pieces
    halved, again and again, until those at fault stand alone.  The outcome of every
    piece is written to ``<out_root>/backfill_log``.  Returns the line counts per piece.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamp = utc_literal(loaded_at)
    parsed = tables.stage_by(
        loadable(parsed_lines(lines)).withColumn("year", F.coalesce(F.year("local_from"), F.col("file_year"))),
        f"{out_root}/staging/parsed_lines", ["feed", "area", "year"])
    store_rejects(lines, out_root, loaded_at)
    counts = materialize(year_pieces(lines))
    columns = feed_columns(parsed)
    pieces: dict[str, list[tuple[str, int]]] = {}
    for r in counts.where("loaded > 0").orderBy("area", "year").collect():
        pieces.setdefault(r["feed"], []).append((r["area"], r["year"]))

    def load(rows: DataFrame, feed: str, held: list[tuple[str, int]]) -> list[tuple]:
        try:
            tables.append(wide_rows(rows, feed, columns[feed], stamp), f"{out_root}/raw/{feed}")
            return [(feed, *piece, "loaded", None) for piece in held]
        except Exception as err:  # reported per piece; the other pieces still load
            if len(held) == 1:
                return [(feed, *held[0], "failed", str(err))]
            half = len(held) // 2
            later = F.struct("area", "year") >= F.struct(*map(F.lit, held[half]))
            return load(rows.where(~later), feed, held[:half]) + load(rows.where(later), feed, held[half:])

    outcomes = [row for feed, held in pieces.items() for row in load(parsed, feed, held)]
    log_schema = "feed string, area string, year int, status string, error string"
    tables.append(spark.createDataFrame(outcomes, log_schema).withColumn("logged_at", stamp),
                  f"{out_root}/backfill_log")
    return counts


def backfill_energy_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all landed energy files in calendar-year pieces per feed and area."""
    lines = read_table(spark, tables_dir, "energy_files")
    return backfill_lines(spark, lines, new_run_folder(spark, "energy-backfill"))


# Daily job over a range of Berlin days --------------------------------------------------------

def day_range_rows(parsed: DataFrame, start_day: dt.date, end_day: dt.date,
                   zone: str = BERLIN) -> DataFrame:
    """Lines whose start lies in whole local days ``start_day``..``end_day``.

    Lines without a UTC start are kept when their local start falls on one of those days.
    """
    lo = local_midnight(F.lit(start_day), zone)
    hi = local_midnight(F.date_add(F.lit(end_day), 1), zone)
    local_day = F.to_date("local_from")
    in_range = (F.col("Datum_von") >= lo) & (F.col("Datum_von") < hi)
    unplaced = (F.col("Datum_von").isNull() &
                (local_day >= F.lit(start_day)) & (local_day <= F.lit(end_day)))
    return parsed.where(in_range | unplaced)


def load_range(spark: SparkSession, lines: DataFrame, feed: str, start_day: dt.date,
               end_day: dt.date, out_root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The daily job: load one feed's lines for whole Berlin days, nothing de-duplicated.

    Lines that cannot be loaded go to the quarantine if their file's name covers one of the days or names none.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    stamp = utc_literal(loaded_at)
    feed_lines = lines.where(of_feed(feed))
    days = file_range(F.col("file_name"))
    touches = (F.left(days, F.lit(10)) <= F.lit(str(end_day))) & (F.right(days, F.lit(10)) >= F.lit(str(start_day)))
    store_rejects(feed_lines.where(touches | (days == "")), out_root, loaded_at)
    parsed = loadable(parsed_lines(feed_lines))
    selected = materialize(day_range_rows(parsed, start_day, end_day))
    columns = feed_columns(selected).get(feed, [])
    tables.append(wide_rows(selected, feed, columns, stamp), f"{out_root}/raw/{feed}")
    landing = landing_rows(selected, {feed: columns}, "feed", "area", F.to_date("local_from").alias("local_date"),
                           "file_name", "line_no", "local_from", "Datum_von", "Datum_bis")
    tables.write_partitioned(landing, f"{out_root}/landing/energy_by_day",
                             ["feed", "area", "local_date"], ["local_from", "file_name", "line_no"])
    return long_rows(selected)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def load_energy_range(spark: SparkSession, tables_dir: str, feed: str = CONSUMPTION.table,
                      start_day="2023-10-29", end_day=None) -> DataFrame:
    """Load one feed's landed lines for whole Berlin days (default: one autumn Sunday)."""
    start = _as_date(start_day)
    end = _as_date(end_day) if end_day is not None else start
    lines = read_table(spark, tables_dir, "energy_files")
    return load_range(spark, lines, feed, start, end, new_run_folder(spark, "energy-range"))


# Line-level reports ---------------------------------------------------------------------------

def scan_locale_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed values of every valid landed line by its file's own header."""
    return energy_csv.scan_locale_csv(read_table(spark, tables_dir, "energy_files"))


def sanitize_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean column names for every distinct header label, with collisions flagged."""
    return energy_csv.header_identifiers(read_table(spark, tables_dir, "energy_files"))


def localize_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC interval of every valid landed line."""
    placed = energy_csv.localized_lines(read_table(spark, tables_dir, "energy_files"))
    return placed.select("file_name", "line_no", "local_from", "utc_from", "utc_to")


def rejected_energy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line that cannot be loaded, with the reason."""
    return energy_csv.rejected_lines(read_table(spark, tables_dir, "energy_files"))


# Reference SQL (DuckDB) for the line-level jobs ------------------------------------------------
# Berlin time follows its rule directly: summer time from the last Sunday of March 01:00 UTC
# to the last Sunday of October 01:00 UTC.

def _wall_time_sql(field: str) -> str:
    pattern = r"\d{1,2}\.\d{1,2}\.\d{4} +\d{1,2}:\d{2}"
    return (f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN "
            f"try_strptime(regexp_replace({field}, ' +', ' ', 'g'), '%d.%m.%Y %H:%M') END")


_LINES_SQL = (
    "heads AS (SELECT file_name, string_split(regexp_replace(regexp_replace(line, '^﻿', ''), "
    "'\\r$', ''), ';') AS labels FROM energy_files WHERE line_no = 1), "
    "body AS (SELECT e.file_name, e.line_no, regexp_replace(e.line, '\\r$', '') AS text, h.labels "
    "FROM energy_files e JOIN heads h USING (file_name) WHERE e.line_no > 1), "
    "classified AS (SELECT *, string_split(text, ';') AS fields FROM body), "
    f"timed AS (SELECT *, {_wall_time_sql('fields[1]')} AS local_from, "
    f"{_wall_time_sql('fields[2]')} AS local_to, "
    "CASE WHEN text = '' THEN 'empty' WHEN len(fields) <> len(labels) THEN 'field_count' END "
    "AS parse_reason FROM classified), "
    "checked AS (SELECT *, coalesce(parse_reason, CASE WHEN local_from IS NULL OR local_to IS NULL "
    "THEN 'bad_time' END) AS reason FROM timed), "
    "valid AS (SELECT * FROM checked WHERE reason IS NULL)")

_PLACED_SQL = (
    "days AS (SELECT *, CAST(local_from AS DATE) AS day, "
    "CAST(make_date(year(local_from), 3, 31) - CAST(dayofweek(make_date(year(local_from), 3, 31)) AS INTEGER) AS DATE) "
    "AS spring, CAST(make_date(year(local_from), 10, 31) - CAST(dayofweek(make_date(year(local_from), 10, 31)) AS INTEGER) "
    "AS DATE) AS autumn FROM valid), "
    "kinds AS (SELECT *, day = spring AND hour(local_from) = 2 AS in_gap, "
    "day = autumn AND hour(local_from) = 2 AS repeated, "
    "local_from >= spring + INTERVAL 3 HOUR AND local_from < autumn + INTERVAL 2 HOUR AS summer "
    "FROM days), "
    "steps AS (SELECT file_name, day, line_no, coalesce(local_from <= lag(local_from) OVER "
    "(PARTITION BY file_name, day ORDER BY line_no), false) AS step FROM kinds WHERE repeated), "
    "per_day AS (SELECT file_name, day, sum(CAST(step AS INTEGER)) AS n_steps, "
    "min(CASE WHEN step THEN line_no END) AS step_at FROM steps GROUP BY file_name, day), "
    "placed AS (SELECT k.*, CASE "
    "WHEN in_gap THEN timezone('UTC', CAST(spring AS TIMESTAMP) + INTERVAL 1 HOUR) "
    "WHEN repeated THEN CASE WHEN p.n_steps <> 1 THEN NULL "
    "WHEN k.line_no < p.step_at THEN timezone('UTC', local_from - INTERVAL 2 HOUR) "
    "ELSE timezone('UTC', local_from - INTERVAL 1 HOUR) END "
    "WHEN summer THEN timezone('UTC', local_from - INTERVAL 2 HOUR) "
    "ELSE timezone('UTC', local_from - INTERVAL 1 HOUR) END AS utc_from "
    "FROM kinds k LEFT JOIN per_day p USING (file_name, day))")

SCAN_LOCALE_CSV_SQL = (
    f"WITH {_LINES_SQL}, "
    "cells AS (SELECT *, unnest(generate_series(3, len(labels))) AS i FROM valid) "
    "SELECT file_name, line_no, regexp_extract(file_name, 'landing/energy/([^/]+)/', 1) AS feed, "
    "regexp_extract(file_name, 'area=([^/]*)', 1) AS area, labels[i] AS label, local_from, local_to, "
    "CASE WHEN fields[i] IN ('-', '') THEN NULL ELSE "
    "CASE WHEN isnan(TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE)) THEN NULL "
    "ELSE TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE) END END AS value FROM cells")

LOCALIZE_TO_UTC_SQL = (
    f"WITH {_LINES_SQL}, {_PLACED_SQL} "
    "SELECT file_name, line_no, local_from, utc_from, utc_from + INTERVAL 15 MINUTE AS utc_to FROM placed")

REJECTED_ENERGY_LINES_SQL = (
    f"WITH {_LINES_SQL}, {_PLACED_SQL} "
    "SELECT file_name, line_no, reason, text AS line FROM checked WHERE reason IS NOT NULL "
    "UNION ALL SELECT file_name, line_no, 'unplaced', text FROM placed WHERE utc_from IS NULL")


def _clean_name_sql(label: str) -> str:
    from wattline.functions.identifiers import UMLAUT_SPELLINGS
    out = label
    for char, spelled in UMLAUT_SPELLINGS:
        out = f"replace({out}, '{char}', '{spelled}')"
    return f"regexp_replace(regexp_replace({out}, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"


SANITIZE_IDENTIFIERS_SQL = (
    "WITH heads AS (SELECT file_name, regexp_extract(file_name, 'landing/energy/([^/]+)/', 1) AS feed, "
    "unnest(string_split(regexp_replace(regexp_replace(line, '^﻿', ''), '\\r$', ''), ';')) AS label "
    "FROM energy_files WHERE line_no = 1), "
    f"named AS (SELECT *, {_clean_name_sql('label')} AS column_name FROM heads), "
    "per AS (SELECT file_name, column_name, count(DISTINCT label) AS n FROM named "
    "GROUP BY file_name, column_name) "
    "SELECT feed, label, first(column_name) AS column_name, count(DISTINCT file_name) AS n_files, "
    "bool_or(n > 1) AS collides FROM named JOIN per USING (file_name, column_name) GROUP BY feed, label")

LOAD_ENERGY_FILES_SQL = (
    f"WITH {_LINES_SQL}, {_PLACED_SQL}, "
    "clean AS (SELECT file_name FROM heads WHERE len(list_distinct(list_transform(labels, "
    f"lambda l: {_clean_name_sql('l')}))) = len(labels)), "
    "cells AS (SELECT *, unnest(generate_series(3, len(labels))) AS i FROM placed "
    "WHERE file_name IN (SELECT file_name FROM clean)) "
    "SELECT regexp_extract(file_name, 'landing/energy/([^/]+)/', 1) AS feed, "
    "regexp_extract(file_name, 'area=([^/]*)', 1) AS area, file_name, line_no, utc_from AS Datum_von, "
    f"utc_from + INTERVAL 15 MINUTE AS Datum_bis, {_clean_name_sql('labels[i]')} AS column_name, "
    "CASE WHEN fields[i] IN ('-', '') THEN NULL ELSE "
    "CASE WHEN isnan(TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE)) THEN NULL "
    "ELSE TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE) END END AS value FROM cells")

_CLEAN_FILES_SQL = (
    "clean AS (SELECT file_name FROM heads WHERE len(list_distinct(list_transform(labels, "
    f"lambda l: {_clean_name_sql('l')}))) = len(labels))")

BACKFILL_ENERGY_BY_YEAR_SQL = (
    f"WITH {_LINES_SQL}, {_PLACED_SQL} "
    "SELECT regexp_extract(c.file_name, 'landing/energy/([^/]+)/', 1) AS feed, "
    "regexp_extract(c.file_name, 'area=([^/]*)', 1) AS area, "
    "CAST(coalesce(year(c.local_from), TRY_CAST(regexp_extract(c.file_name, "
    "'/(\\d{4})-\\d{2}-\\d{2}_[^/]*$', 1) AS INTEGER)) AS INTEGER) AS year, "
    "count(CASE WHEN c.reason IS NULL THEN 1 END) AS loaded, "
    "count(CASE WHEN c.reason IS NOT NULL THEN 1 END) AS rejected, "
    "count(CASE WHEN c.reason IS NULL AND p.utc_from IS NULL THEN 1 END) AS unplaced "
    "FROM checked c LEFT JOIN placed p USING (file_name, line_no) WHERE c.text <> '' "
    "GROUP BY feed, area, year")

WRITE_LANDING_PARQUET_SQL = (
    f"WITH {_LINES_SQL}, {_CLEAN_FILES_SQL} "
    "SELECT regexp_extract(file_name, 'landing/energy/([^/]+)/', 1) AS feed, "
    "regexp_extract(file_name, 'area=([^/]*)', 1) AS area, CAST(local_from AS DATE) AS local_date, "
    "count(*) AS rows, count(DISTINCT file_name) AS files FROM valid "
    "WHERE file_name IN (SELECT file_name FROM clean) GROUP BY feed, area, local_date")

LOAD_ENERGY_RANGE_SQL = (
    f"WITH {_LINES_SQL}, {_PLACED_SQL}, {_CLEAN_FILES_SQL}, "
    "cells AS (SELECT *, unnest(generate_series(3, len(labels))) AS i FROM placed "
    "WHERE file_name IN (SELECT file_name FROM clean) "
    "AND file_name LIKE 'landing/energy/actual_consumption/%' AND ("
    "(utc_from >= timezone('Europe/Berlin', TIMESTAMP '2023-10-29 00:00:00') "
    "AND utc_from < timezone('Europe/Berlin', TIMESTAMP '2023-10-30 00:00:00')) "
    "OR (utc_from IS NULL AND CAST(local_from AS DATE) = DATE '2023-10-29'))) "
    "SELECT 'actual_consumption' AS feed, regexp_extract(file_name, 'area=([^/]*)', 1) AS area, "
    "file_name, line_no, utc_from AS Datum_von, utc_from + INTERVAL 15 MINUTE AS Datum_bis, "
    f"{_clean_name_sql('labels[i]')} AS column_name, "
    "CASE WHEN fields[i] IN ('-', '') THEN NULL ELSE "
    "CASE WHEN isnan(TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE)) THEN NULL "
    "ELSE TRY_CAST(replace(replace(fields[i], '.', ''), ',', '.') AS DOUBLE) END END AS value FROM cells")


def _append_keyed_sql() -> str:
    def value(col: str) -> str:
        idx = f"list_position(list_transform(labels, lambda l: {_clean_name_sql('l')}), '{col}')"
        return (f"CASE WHEN {idx} > 0 THEN CASE WHEN fields[{idx}] IN ('-', '') THEN NULL ELSE "
                f"TRY_CAST(replace(replace(fields[{idx}], '.', ''), ',', '.') AS DOUBLE) END END AS {col}")
    return (f"WITH {_LINES_SQL}, {_PLACED_SQL}, {_CLEAN_FILES_SQL}, "
            "fresh AS (SELECT *, regexp_extract(file_name, 'area=([^/]*)', 1) AS area FROM placed "
            "WHERE file_name IN (SELECT file_name FROM clean) "
            "AND file_name LIKE 'landing/energy/actual_consumption/%' AND utc_from IS NOT NULL), "
            "new AS (SELECT * FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM actual_consumption a "
            "WHERE a.area = f.area AND a.Datum_von = f.utc_from)), "
            "firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY area, "
            "utc_from ORDER BY file_name, line_no) AS rn FROM new) WHERE rn = 1) "
            "SELECT area, utc_from AS Datum_von, utc_from + INTERVAL 15 MINUTE AS Datum_bis, "
            + ", ".join(value(c) for c in CONSUMPTION.raw_columns) + " FROM firsts")


APPEND_RAW_KEYED_SQL = _append_keyed_sql()
