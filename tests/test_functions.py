import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wattline.functions.identifiers import sanitize_identifier
from wattline.functions.numbers import parse_locale_number, round_half_up, threshold_flag
from wattline.functions.times import local_midnight, parse_calendar_day, parse_local_datetime


def test_locale_numbers(spark):
    df = spark.createDataFrame([("1.234,56",), ("-5,10",), ("-",), ("",), ("abc",), ("0,00",)], "t string")
    got = [r[0] for r in df.select(parse_locale_number(F.col("t"))).collect()]
    assert got == [1234.56, -5.1, None, None, None, 0.0]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.25,), (-5.15,), (8426.95,), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_up(F.col("v"))).collect()]
    assert got == [Decimal("1.3"), Decimal("-5.2"), Decimal("8427.0"), None]
    floats = spark.createDataFrame([(10.45,)], "v float")
    # the float 10.45 widens to 10.4499998..., which rounds down
    assert floats.select(round_half_up(F.col("v").cast("double"))).first()[0] == Decimal("10.4")


def test_sanitize_identifiers(spark):
    labels = ["Netzlast inkl. Pumpspeicher [MWh] Originalauflösungen", "Datum von",
              "∅ Anrainer DE/LU [€/MWh] Originalauflösungen", "Österreich [€/MWh]", "Café_ß"]
    expected = ["Netzlast_inkl_Pumpspeicher_MWh_Originalaufloesungen", "Datum_von",
                "Anrainer_DE_LU_MWh_Originalaufloesungen", "Oesterreich_MWh", "Caf_ss"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    assert [r[0] for r in df.select(sanitize_identifier(F.col("l"))).collect()] == expected


def test_local_datetime_and_days(spark):
    df = spark.createDataFrame([("27.10.2023  02:15",), ("27.10.2023 02:15",), ("31.02.2024 00:00",),
                                ("Fehler",)], "t string")
    got = [r[0] for r in df.select(parse_local_datetime(F.col("t"))).collect()]
    assert got[0] == got[1] == dt.datetime(2023, 10, 27, 2, 15)
    assert got[2] is None and got[3] is None
    days = spark.createDataFrame([("2024-03-31",), ("2024.03.31",), ("2024/03/31",)], "t string")
    parsed = [r[0] for r in days.select(parse_calendar_day(F.col("t"))).collect()]
    assert parsed == [dt.date(2024, 3, 31), dt.date(2024, 3, 31), None]
    ms = days.select(F.unix_seconds(local_midnight(parse_calendar_day(F.col("t")), "Europe/Berlin"))).first()[0]
    assert ms == int(dt.datetime(2024, 3, 30, 23, tzinfo=dt.timezone.utc).timestamp())


def test_threshold_flag(spark):
    df = spark.createDataFrame([(-1.0,), (150.0,), (150.0001,), (None,)], "v double")
    assert [r[0] for r in df.select(threshold_flag(F.col("v"))).collect()] == \
        ["Negative", "Normal", "High Spike", "Normal"]


def test_only_numbers_are_parsed(spark):
    texts = ["1.234,5", "12d", "1f", "Infinity", "NaN", "-5,10", " 7 ", "1e3", "0x10"]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(parse_locale_number(F.col("t"))).collect()] == [
        1234.5, None, None, None, None, -5.1, 7.0, 1000.0, None]
