import datetime as dt
import math

from wattline.operators.gaps import missing_slots
from wattline.sources import series_catalog
from wattline.sources import weather_responses as W

REQ_SCHEMA = ("request_id bigint, resolution string, location_ids array<bigint>, "
              "variables array<string>, start_date string, end_date string, requested_at timestamp")
RESP_SCHEMA = ("request_id bigint, location_index int, time bigint, time_end bigint, step bigint, "
               "variables array<array<float>>")


def test_unpack_checks_and_values(spark):
    t = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, "hourly", [10, 20], ["temperature_2m", "wind_speed_100m"], "2024-01-01", "2024-01-01", t)],
        REQ_SCHEMA)
    nan = float("nan")
    responses = spark.createDataFrame([
        (1, 0, 0, 7200, 3600, [[1.0, nan], [5.0, 6.0]]),      # good, NaN inside
        (1, 0, 0, 7200, 3600, [[1.0, nan], [5.0, 6.0]]),      # stored twice
        (1, 2, 0, 7200, 3600, [[1.0, 2.0], [5.0, 6.0]]),      # index outside the list
        (1, 1, 0, 7200, 3600, [[1.0, 2.0]]),                  # one array missing
        (1, 1, 0, 7200, 3600, [[1.0, 2.0], [5.0]]),           # short array
        (9, 0, 0, 3600, 3600, [[1.0], [2.0]]),                # unknown request
    ], RESP_SCHEMA)
    reasons = sorted(r["reason"] for r in W.rejected_responses(responses, requests).collect())
    assert reasons == ["bad_index", "length", "no_request", "variable_count"]
    long = W.unpack_long(responses, requests).collect()
    assert len(long) == 8
    temps = sorted((r["date"], r["value"]) for r in long if r["variable"] == "temperature_2m")
    assert temps[0][1] == 1.0 and temps[-1][1] is None
    points = spark.createDataFrame([(10, "Kiel")], "location_id bigint, city string")
    wide = W.unpack_wide(responses, requests, points).collect()
    assert len(wide) == 4 and {r["city"] for r in wide} == {"Kiel"}
    assert {r["wind_speed"] for r in wide} == {5.0, 6.0} and all(r["snowfall"] is None for r in wide)


def test_catalog_modules(spark):
    schema = ("catalog_id bigint, main array<struct<name string, sub array<struct<name string, "
              "module struct<default array<struct<id bigint, region array<string>>>, "
              "other array<struct<id bigint, region array<string>>>>>>>>")
    main, sub = series_catalog.DEFAULT_MAIN, series_catalog.DEFAULT_SUB
    rows = [(1, [("other", [(sub, ([(1, ["DE-LU"])], None))]),
                 (main, [(sub, ([(2, ["AT"]), (3, ["DE-LU", "AT"])], [(3, ["DE-LU"]), (4, None)])),
                         (sub, None), ("x", ([(5, ["DE-LU"])], None))])])]
    got = [tuple(r) for r in series_catalog.module_ids(spark.createDataFrame(rows, schema))
           .orderBy("position").collect()]
    assert got == [(1, 1, 0, 1, "default", 3), (1, 1, 0, 2, "other", 3)]


def brute_missing(starts, step):
    present = sorted(set(starts))
    first, last = present[0], present[-1]
    grid = [first + k * step for k in range(int((last - first) / step) + 1)]
    on = set(s for s in present if (s - first) % step == 0)
    missing = [g not in on for g in grid]
    runs = sum(1 for i, m in enumerate(missing) if m and (i == 0 or not missing[i - 1]))
    return len(grid), len(on), len(grid) - len(on), runs


def test_missing_slots_against_brute_force(spark):
    step = 900
    starts = [0, 900, 900, 3600, 4500, 4600, 9000, 9900, 18000]
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("A", base + dt.timedelta(seconds=s)) for s in starts] + [("A", None)],
                               "area string, ts timestamp")
    row = missing_slots(df, ["area"], "ts", step).first()
    assert (row["expected"], row["present"], row["missing"], row["gap_runs"]) == brute_missing(starts, step)
    assert math.isclose((row["last_start"] - row["first_start"]).total_seconds(), 18000)


def test_request_day_bounds(spark):
    from wattline.plans.weather_load import request_day_bounds
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "hourly", [1], ["x"], "2024.03.31", "2024-10-27", t),
                                (2, "hourly", [1], ["x"], "2024/03/31", "31.10.2024", t)], REQ_SCHEMA)
    rows = {r["request_id"]: r for r in request_day_bounds(df).collect()}
    def ms(*parts):
        return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1000)

    assert rows[1]["start_gmt"] == ms(2024, 3, 31) and rows[1]["start_berlin"] == ms(2024, 3, 30, 23)
    assert rows[1]["end_berlin"] == ms(2024, 10, 26, 22) and rows[1]["end_next_berlin"] == ms(2024, 10, 27, 23)
    assert rows[2]["start_gmt"] is None and rows[2]["end_next_berlin"] is None
