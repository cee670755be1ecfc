"""Landed energy CSV files, held as one row per physical line.

Input: ``file_name``, ``line_no`` (1-based), ``line``.  The file path names the
feed (folder after ``landing/energy/``) and the market area (``area=<code>``).
Line 1 is a ``;``-separated header with a byte-order mark; data lines start with
two Berlin wall times followed by German-formatted numbers.

Each file's header is joined to its lines once, so every later step works on
ordinary columns: field splitting, validation, number parsing and the placing
of local times on UTC all stay inside Spark's generated code.  Only the lines
of the repeated autumn hour need an ordered window, and that window runs on
those few lines alone before a join brings the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.identifiers import sanitize_identifier, sanitize_labels
from wattline.functions.numbers import parse_locale_number
from wattline.functions.times import (
    BERLIN, UTC, add_seconds, floor_to_step, instant_from_utc_wall, parse_local_datetime,
)

FEED_PATTERN = r"landing/energy/([^/]+)/"
AREA_PATTERN = r"area=([^/]*)"
FIRST_DAY_PATTERN = r"/(\d{4})-\d{2}-\d{2}_[^/]*$"
BOM = "﻿"
INTERVAL_SECONDS = 900


def strip_line_end(line):
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add ``feed``, ``area`` and ``file_year`` (year of the first day in the file name)."""
    return lines.withColumns({
        "feed": F.regexp_extract("file_name", FEED_PATTERN, 1),
        "area": F.regexp_extract("file_name", AREA_PATTERN, 1),
        "file_year": F.regexp_extract("file_name", FIRST_DAY_PATTERN, 1).try_cast("int"),
    })


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header labels (BOM and carriage return dropped) and their count."""
    header = strip_line_end(F.regexp_replace(F.col("line"), f"^{BOM}", ""))
    heads = (with_file_parts(lines.where(F.col("line_no") == 1))
             .select("file_name", "feed", "area", "file_year",
                     F.split(header, ";", -1).alias("labels")))
    names = sanitize_labels(F.col("labels"))
    return heads.select(
        "*",
        F.size("labels").alias("n_fields"),
        names.alias("column_names"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("names_collide"),
    )


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its fields, local times and rejection reason.

    ``reason`` is NULL for a valid line, else the first that applies of
    ``empty``, ``field_count`` (number of ``;`` fields differs from the header's)
    and ``bad_time`` (a first-two field that is no day-first wall time).
    """
    heads = file_headers(lines)
    body = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", strip_line_end(F.col("line")).alias("text")))
    joined = body.join(heads, on="file_name", how="inner")
    fields = F.split(F.col("text"), ";", -1)
    with_fields = joined.select(
        "file_name", "line_no", "text", "feed", "area", "file_year", "labels", "column_names",
        "names_collide", "n_fields", fields.alias("fields"),
    ).withColumns({
        "local_from": parse_local_datetime(F.col("fields")[0]),
        "local_to": parse_local_datetime(F.try_element_at("fields", F.lit(2))),
    })
    reason = (F.when(F.col("text") == "", F.lit("empty"))
              .when(F.size("fields") != F.col("n_fields"), F.lit("field_count"))
              .when(F.col("local_from").isNull() | F.col("local_to").isNull(), F.lit("bad_time")))
    return with_fields.withColumn("reason", reason)


def _with_measures(rows: DataFrame, *keep: str) -> DataFrame:
    n = F.greatest(F.col("n_fields") - 2, F.lit(0))
    return rows.select(
        "file_name", "line_no", "feed", "area", "file_year", "local_from", "local_to",
        "names_collide", "text", *keep,
        F.slice("labels", 3, n).alias("measure_labels"),
        F.slice("column_names", 3, n).alias("measure_names"),
        F.transform(F.slice("fields", 3, n), lambda field: parse_locale_number(field)).alias("values"),
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its ``reason`` (see :func:`classified_lines`) and the columns of
    :func:`valid_lines`: all that a load needs to know, so that it can store this and parse each line once."""
    return _with_measures(classified_lines(lines), "reason")


def valid_lines(lines: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Valid data lines with measure labels, clean names and parsed values as arrays.

    ``checked`` may give the result of :func:`checked_lines`, if it is stored.
    """
    if checked is not None:
        return checked.where(F.col("reason").isNull()).drop("reason")
    return _with_measures(classified_lines(lines).where(F.col("reason").isNull()))


def long_values(valid: DataFrame, *keep: str) -> DataFrame:
    """One row per valid line and measure: ``label``, ``column_name``, ``value``."""
    zipped = F.arrays_zip(F.col("measure_labels").alias("label"),
                          F.col("measure_names").alias("column_name"),
                          F.col("values").alias("value"))
    return valid.select(*keep, F.inline(zipped))


def scan_locale_csv(lines: DataFrame) -> DataFrame:
    """Typed values of every valid line, one row per header label from the third on."""
    return long_values(valid_lines(lines), "file_name", "line_no", "feed", "area",
                       "local_from", "local_to").select(
        "file_name", "line_no", "feed", "area", "label", "local_from", "local_to", "value")


def header_identifiers(lines: DataFrame) -> DataFrame:
    """Every distinct (feed, label) of the headers with its clean name and collision flag.

    ``n_files`` counts the files whose header holds the label; ``collides`` is
    true when in some such header a different label cleans to the same name.
    """
    heads = file_headers(lines).select("file_name", "feed", F.explode("labels").alias("label"))
    named = heads.withColumn("column_name", sanitize_identifier(F.col("label")))
    per_name = (named.groupBy("file_name", "column_name")
                .agg(F.countDistinct("label").alias("_labels")))
    flagged = named.join(per_name, on=["file_name", "column_name"], how="inner")
    return (flagged.groupBy("feed", "label")
            .agg(F.first("column_name").alias("column_name"),
                 F.countDistinct("file_name").alias("n_files"),
                 F.max(F.col("_labels") > 1).alias("collides")))


# Placing local times on UTC ---------------------------------------------------------------

def localize_lines(valid: DataFrame, zone: str = BERLIN, order_group: str = "file_name",
                   order_col: str = "line_no") -> DataFrame:
    """Add ``utc_from`` and ``utc_to`` for the local interval start ``local_from``.

    * A wall time that exists once maps to its instant.
    * A wall time in the spring gap maps to the first instant after the gap
      (02:30 on the spring Sunday becomes 03:00 local, 01:00 UTC).
    * Wall times of the repeated autumn hour are read in file order per file and
      local day: if exactly one of them is not later than the one before, those
      before it take summer time and it and those after take winter time;
      otherwise all of that file's repeated-hour starts are NULL.

    ``utc_to`` is ``utc_from`` plus 15 minutes.
    """
    local = F.col("local_from")
    first_reading = F.convert_timezone(F.lit(zone), F.lit(UTC), local)
    back = F.convert_timezone(F.lit(UTC), F.lit(zone), first_reading)
    later_reading = first_reading + F.expr("INTERVAL 1 HOUR")
    rows = valid.withColumns({
        "_first": instant_from_utc_wall(first_reading),
        "_in_gap": back != local,
        "_ambiguous": (back == local) &
                      (F.convert_timezone(F.lit(UTC), F.lit(zone), later_reading) == local),
        "_day": F.to_date(local),
    })

    repeated = rows.where("_ambiguous").select(order_group, "_day", order_col, "local_from")
    in_order = Window.partitionBy(order_group, "_day").orderBy(order_col)
    steps = repeated.withColumn(
        "_step", F.coalesce(F.col("local_from") <= F.lag("local_from").over(in_order), F.lit(False)))
    per_day = (steps.groupBy(order_group, "_day")
               .agg(F.sum(F.col("_step").cast("int")).alias("_n_steps"),
                    F.min(F.when(F.col("_step"), F.col(order_col))).alias("_step_at")))

    placed = rows.join(per_day, on=[order_group, "_day"], how="left")
    resolved = (F.when(F.col("_n_steps") != 1, F.lit(None).cast("timestamp"))
                .when(F.col(order_col) < F.col("_step_at"), F.col("_first"))
                .otherwise(add_seconds(F.col("_first"), 3600)))
    utc_from = (F.when(F.col("_in_gap"), floor_to_step(F.col("_first"), 3600))
                .when(F.col("_ambiguous"), resolved)
                .otherwise(F.col("_first")))
    return (placed.withColumn("utc_from", utc_from)
            .withColumn("utc_to", add_seconds(F.col("utc_from"), INTERVAL_SECONDS))
            .drop("_first", "_in_gap", "_ambiguous", "_day", "_n_steps", "_step_at"))


def localized_lines(lines: DataFrame, zone: str = BERLIN, checked: DataFrame | None = None) -> DataFrame:
    """Valid lines with their UTC interval; ``checked`` is that of :func:`valid_lines`."""
    return localize_lines(valid_lines(lines, checked), zone)


def unreadable_files(lines: DataFrame) -> DataFrame:
    """Every data line of the files that cannot be loaded as a whole, with the reason.

    ``no_header`` if a file has no line 1, ``column_collision`` if labels of its
    header clean to the same name.
    """
    heads = file_headers(lines).select("file_name", "names_collide")
    return (lines.where(F.col("line_no") > 1).join(heads, on="file_name", how="left")
            .where(F.coalesce("names_collide", F.lit(True)))
            .select("file_name", "line_no",
                    F.when(F.col("names_collide"), "column_collision").otherwise("no_header").alias("reason"),
                    strip_line_end(F.col("line")).alias("line")))


def rejected_lines(lines: DataFrame, zone: str = BERLIN, checked: DataFrame | None = None) -> DataFrame:
    """Every line after the header that cannot be loaded, with the reason.

    Besides the parse reasons of :func:`classified_lines`, a valid line whose
    start cannot be placed on UTC is ``unplaced``.  ``checked`` is that of :func:`valid_lines`.
    """
    return rejected_of(classified_lines(lines) if checked is None else checked, localized_lines(lines, zone, checked))


def rejected_of(classified: DataFrame, placed: DataFrame) -> DataFrame:
    """The lines that cannot be loaded, from the classified lines and the valid ones after their placing on UTC."""
    bad = classified.where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "reason", F.col("text").alias("line"))
    unplaced = (placed.where(F.col("utc_from").isNull())
                .select("file_name", "line_no", F.lit("unplaced").alias("reason"),
                        F.col("text").alias("line")))
    return bad.unionByName(unplaced)
