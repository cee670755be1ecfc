"""Check landed energy files before anything is loaded from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import parse_local_datetime, utc_literal
from wattline.operators import tables
from wattline.session import materialize, new_run_folder
from wattline.sources import energy_csv
from wattline.sources.raw_tables import read_table

FILE = ["table_name", "file_name"]
LANDED_TABLES = ("energy_files", "manual_energy_files")


def copies(lines: DataFrame) -> DataFrame:
    """Each file that repeats an earlier-named one line by line, with ``copy_of``, the least such name.

    Files with the same number of lines and the same sums of line hashes may be copies, in whatever order their lines
    are stored.  Each is then compared with the first of its group in full; carriage returns count.
    """
    marks = [F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)") for seed in (1, 2)]
    prints = lines.groupBy(*FILE).agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(f"sum_{i}") for i, m in enumerate(marks)])
    alike = ["n", "sum_0", "sum_1"]
    first = prints.groupBy(*alike).agg(F.min(F.struct("file_name", "table_name")).alias("of"))
    maybe = prints.join(first, alike).where("file_name > of.file_name").select(*FILE, "n", "of")
    mine = lines.join(maybe, FILE)
    theirs = lines.select(F.struct("file_name", "table_name").alias("of"), "line_no", "line")
    equal = mine.join(theirs, ["of", "line_no", "line"], "left_semi").groupBy(*FILE, "n", "of").agg(F.count(F.lit(1)).alias("same"))
    return equal.where("same = n").select(*FILE, F.col("of.file_name").alias("copy_of"))


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per file of ``lines`` (``table_name``, ``file_name``, ``line_no``, ``line``).

    ``status`` is the first that applies: ``no_header`` if line 1 is missing or begins with a time, ``colliding_names``
    if two header fields clean to one column name, ``no_data`` if no line is valid, else ``ok``.
    """
    # The readers tell files apart by name, and both tables may hold the same name.
    named = lines.select(F.concat_ws("|", *FILE).alias("file_name"), "line_no", "line")
    heads = energy_csv.file_headers(named).where(parse_local_datetime(F.col("labels")[0]).isNull())
    heads = heads.select("file_name", "names_collide", F.lit(True).alias("has_header"))
    with_header = named.join(heads, "file_name", "left_semi")
    valid = energy_csv.classified_lines(with_header).where("reason IS NULL").select("file_name", "line_no", "local_from")
    filled = energy_csv.strip_line_end(F.col("line")) != ""
    rows = named.join(heads, "file_name", "left").join(valid, ["file_name", "line_no"], "left")
    in_body = F.col("has_header").isNull() | (F.col("line_no") > 1)
    per_file = rows.groupBy("file_name").agg(
        F.max("has_header").alias("has_header"), F.max("names_collide").alias("names_collide"),
        F.count("local_from").alias("valid_lines"),
        F.count_if(in_body & filled & F.col("local_from").isNull()).alias("bad_lines"),
        F.min("local_from").alias("first_from"), F.max("local_from").alias("last_from"))
    status = (F.when(F.col("has_header").isNull(), "no_header").when(F.col("names_collide"), "colliding_names")
              .when(F.col("valid_lines") == 0, "no_data").otherwise("ok"))
    audited = per_file.select(
        F.substring_index("file_name", "|", 1).alias("table_name"),
        F.expr("substring(file_name, instr(file_name, '|') + 1)").alias("file_name"),
        status.alias("status"), "valid_lines", "bad_lines", "first_from", "last_from")
    return audited.join(copies(lines), FILE, "left")


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit all landed files; those whose header can't be used go to the quarantine with the reason."""
    landed = [read_table(spark, tables_dir, name).select(F.lit(name).alias("table_name"), "file_name", "line_no", "line") for name in LANDED_TABLES]
    found = materialize(audit_files(reduce(DataFrame.unionByName, landed)))
    unusable = found.where(F.col("status").isin("no_header", "colliding_names")).select(*FILE, F.col("status").alias("reason"))
    tables.append(unusable.withColumn("quarantined_at", utc_literal(dt.datetime.now(dt.timezone.utc))),
                  f"{new_run_folder(spark, 'file-audit')}/quarantine/energy_files")
    return found
