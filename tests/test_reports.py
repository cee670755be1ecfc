from pyspark.sql import functions as F
import datetime as dt
from decimal import Decimal

from wattline.operators.spine import cross_source_spine, time_spine
from wattline.plans import marts, staging
from wattline.plans.feeds import GENERATION

def D(x):
    return None if x is None else Decimal(str(x))


def slots(spark, day, pairs):
    base = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
    rows = [(base + dt.timedelta(minutes=15 * i), D(p), D(g), D(g), D(1)) for i, (p, g) in enumerate(pairs)]
    return spark.createDataFrame(rows, "ts timestamp, p decimal(10,1), g decimal(10,1), r decimal(10,1), "
                                       "q decimal(10,1)")


def test_daily_kpi_cases(spark):
    cases = [([(100, 10), (200, 30)], "175.00", "High Spike"),
             ([(100, 10), (None, 30)], "25.00", "Normal"),
             ([(-5, 10)], "-5.00", "Negative"),
             ([(80, 0)], None, "Normal"),
             ([(150, 10)], "150.00", "Normal"),
             ([(150, 999), (150.1, 1)], "150.00", "High Spike")]
    for day, (pairs, avg, flag) in enumerate(cases, start=1):
        out = marts.daily_kpis(slots(spark, day, pairs), [], "p", "g", "r", "q", ts="ts").first()
        assert (None if out["avg_price_de_lu"] is None else str(out["avg_price_de_lu"])) == avg
        assert out["price_status_flag"] == flag


def test_generation_totals(spark):
    cols = GENERATION.raw_columns
    values = {c: None for c in cols}
    values["Wind_Offshore_MWh_Originalaufloesungen"] = 0.04
    values["Wind_Onshore_MWh_Originalaufloesungen"] = 0.04
    schema = "area string, Datum_von timestamp, " + ", ".join(f"{c} double" for c in cols)
    raw = spark.createDataFrame([("DE-LU", dt.datetime(2024, 1, 1), *[values[c] for c in cols])], schema)
    row = staging.stage_generation(raw).first()
    assert row["wind_offshore"] == Decimal("0.0") and row["total_wind_energy"] == Decimal("0.1")
    assert row["biomasse"] == Decimal("0.0")
    values = {c: 0.0 for c in cols}
    values["Pumpspeicher_MWh_Originalaufloesungen"] = 10.0
    raw = spark.createDataFrame([("DE-LU", dt.datetime(2024, 1, 1), *[values[c] for c in cols])], schema)
    assert staging.stage_generation(raw).first()["total_fossil_energy"] == Decimal("10.0")


def test_spines(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("A", t), ("A", t + dt.timedelta(hours=1)), ("B", None)],
                               "area string, ts timestamp")
    assert time_spine(df, "ts", ["area"]).count() == 5
    later = spark.createDataFrame([(t - dt.timedelta(hours=1),)], "ts timestamp")
    assert cross_source_spine(df, "ts", later, "ts").count() == 0
    long_range = spark.createDataFrame([(t,), (t + dt.timedelta(days=40),)], "ts timestamp")
    assert cross_source_spine(long_range, "ts", long_range, "ts").count() == 40 * 96 + 1


def test_gap_runs_ignore_a_last_start_off_the_grid(spark):
    from wattline.operators.gaps import missing_slots
    rows = spark.createDataFrame([("a", t) for t in (0, 900, 1800, 1900)], "area string, t long")
    found = missing_slots(rows.withColumn("t", F.timestamp_seconds("t")), ["area"], "t", 900).first()
    assert (found["missing"], found["gap_runs"]) == (0, 0)


def test_partitions_are_split_over_files(spark, tmp_path):
    from wattline.operators.tables import write_partitioned
    rows = spark.range(200_000).select((F.col("id") % 2).alias("feed"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        write_partitioned(rows.repartition(8), str(tmp_path / "t"), ["feed"])
    finally:
        spark.conf.unset(size)
    for feed in (0, 1):
        assert len(list((tmp_path / "t" / f"feed={feed}").glob("*.parquet"))) > 1


def test_wide_table_has_every_column_and_one_row_a_slot(spark, sf001):
    from wattline.plans.wide import wide_table
    wide = wide_table(spark, sf001)
    assert len(wide.columns) == len(set(wide.columns)) == 139
    slot = wide.columns[0]
    n, slots = wide.agg(F.count("*"), F.count_distinct(slot)).first()
    assert n == slots > 0
