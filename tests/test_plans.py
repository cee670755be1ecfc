"""Physical plans: filters reach the scans and the hot paths stay inside the JVM."""

from wattline.plans import marts, raw_checks, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_area_filter_reaches_the_scans(spark, sf001):
    plan = _plan(marts.mart_daily_kpis(spark, sf001))
    assert "PushedFilters: [IsNotNull(area), EqualTo(area,DE-LU)" in plan
    assert "forecasted_energy_generation_day_ahead" not in plan
    assert "forecasted_weather" not in plan


def test_no_python_in_sql_expressible_jobs(spark, sf001):
    for df in (marts.mart_daily_kpis(spark, sf001), weather.pivot_weather_actual(spark, sf001),
               raw_checks.missing_slots_report(spark, sf001), marts.per_area_daily_kpis(spark, sf001)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pivot_is_one_hash_aggregate_per_slot(spark, sf001):
    plan = _plan(weather.pivot_weather_actual(spark, sf001))
    assert plan.count("Expand") == 0
    assert "HashAggregate" in plan
