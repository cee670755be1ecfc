import datetime as dt
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from wattline.operators.resample import interpolate_linear, lead_columns, linear_step
from wattline.plans import weather

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def hourly(spark, rows):
    data = [(loc, city, T0 + dt.timedelta(hours=h), None if v is None else Decimal(str(v)))
            for loc, city, h, v in rows]
    return spark.createDataFrame(data, "location_id long, city string, t timestamp, v decimal(10,1)")


def test_interpolation_cases(spark):
    df = hourly(spark, [(1, "Kiel", 0, 10.0), (1, "Kiel", 1, 14.0), (1, "Kiel", 3, 22.0),
                        (2, "Berlin", 0, 5.0), (2, "Berlin", 1, None),
                        (3, "Hamburg", 0, 350.0), (3, "Hamburg", 1, 10.0)])
    out = interpolate_linear(df, ["v"], "location_id", "t", keep_columns=["city"])
    got = {}
    for r in out.orderBy("location_id", "timestamp_15min").collect():
        got.setdefault(r["city"], []).append(None if r["v"] is None else float(r["v"]))
    assert got["Kiel"] == [10.0, 11.0, 12.0, 13.0, 14.0, 16.0, 18.0, 20.0, 22.0]
    assert got["Berlin"] == [5.0, 5.0, 5.0, 5.0, None, None, None, None]
    assert got["Hamburg"] == [350.0, 265.0, 180.0, 95.0, 10.0, 10.0, 10.0, 10.0]


def test_steps_round_halves_away_from_zero_without_dividing_decimals(spark):
    pairs = [(a, b) for a in ("-999999999.9", "-2.3", "-0.1", "0.0", "0.2", "7.7", "999999999.9", None)
             for b in ("-999999999.8", "-0.3", "0.0", "0.1", "7.9", "999999999.9", None)]
    df = spark.createDataFrame([(a, b, m) for a, b in pairs for m in (0, 10, 15, 30, 45)], "v string, w string, m int")
    out = df.select("*", linear_step(F.col("v").cast("decimal(10,1)"), F.col("w").cast("decimal(10,1)"), F.col("m")).alias("x"))
    for r in out.collect():
        v, w = (None if x is None else Fraction(x) for x in (r["v"], r["v"] if r["w"] is None else r["w"]))
        tenths = None if v is None else 10 * (v + (w - v) * r["m"] / 60)
        want = None if v is None else (1 if tenths > 0 else -1) * int(abs(tenths) + Fraction(1, 2))
        assert r["x"] == (None if want is None else Decimal(want) / 10), r
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "/ 60.0)" in plan and "/ 60)" not in plan


def test_lead_crosses_blocks_and_gaps(spark):
    rows = [(1, "Kiel", h, float(h)) for h in (0, 1, 500, 2000)]
    df = hourly(spark, rows)
    led = lead_columns(df, ["v"], "location_id", "t", block_seconds=3 * 3600).orderBy("t")
    assert [None if r["next_v"] is None else float(r["next_v"]) for r in led.collect()] == \
        [1.0, 500.0, 2000.0, None]


def test_forecast_staging_and_pivot(spark):
    raw = spark.createDataFrame(
        [(1, "Kiel", T0, T0, 1.0, 20.0, 10.46, 0.0, 0.0, 100.0, 0.0, 0.0),
         (1, "Kiel", T0, T0 + dt.timedelta(days=1), 1.0, 30.0, 10.46, 0.0, 0.0, 100.0, 0.0, 0.0),
         (2, "Unlisted", T0, T0, 5.0, 5.0, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
        "location_id long, city string, date timestamp, loaded_at timestamp, temperature_2m float, "
        "wind_speed_80m float, wind_direction_80m float, snowfall float, precipitation float, "
        "shortwave_radiation float, direct_radiation float, diffuse_radiation float")
    pivot = weather.weather_forecast_15min(raw)
    row = pivot.first()
    assert pivot.count() == 1 and len(pivot.columns) == 49
    # the later load wins; 30 x 1.05 = 31.5; direction 10.46 -> 10.5 -> 11
    assert row["wind_speed_100m_kiel"] == Decimal("31.5")
    assert row["wind_direction_100m_kiel"] == 11
    assert row["temperature_2m_berlin"] is None


def test_actual_staging_rounding(spark):
    raw = spark.createDataFrame([(10.46, 20.04), (359.6, 1.25)], "d float, s float") \
        .select(F.col("d").alias("wind_direction_100m"))
    from wattline.functions.numbers import round_to_whole
    got = [r[0] for r in raw.select(round_to_whole(F.col("wind_direction_100m"))).collect()]
    assert got == [10, 360]


def _raw_hourly(spark, rows):
    schema = ("location_id long, city string, date timestamp, loaded_at timestamp, temperature_2m float, "
              "wind_speed_100m float, wind_direction_100m float, snowfall float, precipitation float, "
              "shortwave_radiation float, direct_radiation float, diffuse_radiation float")
    return spark.createDataFrame(rows, schema)


def test_refresh_replaces_window_and_is_idempotent(spark, tmp_path):
    def row(hour, value, loaded):
        return (1, "Kiel", T0 + dt.timedelta(hours=hour), T0 + dt.timedelta(hours=loaded),
                value, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)

    old = [row(h, 1.0, 0) for h in range(0, 120)]
    late = [row(100, 9.0, 200), row(10, 9.0, 200)]   # one revision inside the lookback, one before it
    raw = _raw_hourly(spark, old + late)
    as_of = T0 + dt.timedelta(hours=150)
    path = str(tmp_path / "table")
    weather.write_weather_table(weather.weather_actual_15min(raw.where(F.col("loaded_at") < as_of)), path)
    after = weather.refresh_weather_table(spark, path, raw, as_of, weather.weather_actual_15min,
                                          str(tmp_path / "staging"))
    first_rows = sorted(map(tuple, after.collect()))
    temps = {r["timestamp_15min"].replace(tzinfo=None): float(r["temperature_2m_kiel"])
             for r in after.collect()}
    naive = T0.replace(tzinfo=None)
    assert temps[naive + dt.timedelta(hours=100)] == 9.0      # inside the window: replaced
    assert temps[naive + dt.timedelta(hours=10)] == 1.0       # before the window: never reached
    again = weather.refresh_weather_table(spark, path, raw, as_of, weather.weather_actual_15min,
                                          str(tmp_path / "staging"))
    assert sorted(map(tuple, again.collect())) == first_rows


def test_blocked_lead_equals_plain_lead(spark, sf001):
    from pyspark.sql import Window

    staged = weather.stage_weather_actual(weather.latest_weather(
        spark.read.parquet(f"{sf001}/historical_weather.parquet")))
    plain = staged.select("location_id", "timestamp_hourly", F.lead("temperature_2m").over(
        Window.partitionBy("location_id").orderBy("timestamp_hourly")).alias("next_temperature_2m"))
    expected = sorted(map(tuple, plain.collect()))
    for block in (3600, 6 * 3600, 30 * 86400):
        led = lead_columns(staged, ["temperature_2m"], "location_id", "timestamp_hourly",
                           block_seconds=block)
        got = sorted(map(tuple, led.select("location_id", "timestamp_hourly", "next_temperature_2m")
                         .collect()))
        assert got == expected


def test_lookback_is_whole_days_of_24_hours(spark, tmp_path):
    as_of = dt.datetime(2024, 10, 28, 12, tzinfo=dt.timezone.utc)
    seen = []
    rows = spark.createDataFrame([(as_of - dt.timedelta(hours=h),) for h in (71, 72, 73)], "date timestamp")

    def build(window):
        seen.append(window.count())
        return window.select(F.col("date").alias("timestamp_15min"))

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        weather.refresh_weather_table(spark, str(tmp_path / "t"), rows, as_of, build, str(tmp_path / "staging"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen == [2]


def test_point_coverage(spark, tmp_path):
    hours = [(1, T0 + dt.timedelta(hours=h)) for h in (0, 1, 1, 4, 6)] + [(9, T0)]
    spark.createDataFrame(hours, "location_id long, date timestamp").write.parquet(str(tmp_path / "historical_weather.parquet"))
    spark.createDataFrame([(1, "Kiel"), (2, "Ulm")], "location_id long, city string").write.parquet(str(tmp_path / "weather_points.parquet"))
    got = {r[0]: (r[1], *r[4:]) for r in weather.weather_points_coverage(spark, str(tmp_path)).collect()}
    assert got == {1: ("Kiel", 7, 4, 3, 2), 2: ("Ulm", 0, 0, 0, 0), 9: (None, 1, 1, 0, 0)}
