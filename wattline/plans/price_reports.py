"""Reports that set hourly prices against what was generated in the same hours."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.times import add_seconds, floor_to_step, utc_date
from wattline.operators.episodes import episodes
from wattline.plans.feeds import GENERATION, GENERATION_FORECAST, PRICES
from wattline.plans.marts import CROSS_BORDER_ZONES, STACK_LAYERS, latest_staged_sql
from wattline.plans.reference_sql import round_text
from wattline.plans.staging import stage_generation, stage_generation_forecast, stage_prices
from wattline.plans.wide import latest_raw
from wattline.sources.raw_tables import read_table

HOUR = 3600
FOSSIL = dict((name, parts) for name, parts, _ in STACK_LAYERS)["gen_fossil"]


def stress_flag(price: Column) -> Column:
    """``Negative`` below 0, ``High Spike`` above 150, else NULL."""
    return F.when(price < 0, "Negative").when(price > 150, "High Spike")


def hourly_prices(raw_prices: DataFrame) -> DataFrame:
    """Latest staged prices that start on the full hour."""
    full_hour = F.pmod(F.unix_micros("timestamp_15min"), F.lit(HOUR * 1_000_000)) == 0
    return stage_prices(latest_raw(raw_prices, PRICES)).where(full_hour).withColumnRenamed("timestamp_15min", "hour")


def hourly_generation(raw_generation: DataFrame) -> DataFrame:
    """Sums of each area's generation slots per hour, however many slots the hour has."""
    staged = stage_generation(latest_raw(raw_generation, GENERATION))
    return (staged.groupBy("area", floor_to_step(F.col("timestamp_15min"), HOUR).alias("hour"))
            .agg(F.sum("total_renewable_energy").alias("total_renewable_energy"), F.sum("total_generation").alias("total_generation"),
                 F.sum(reduce(add, map(F.col, FOSSIL))).alias("gen_fossil")))


def share(part: str, whole: str) -> Column:
    """One sum over another as a fraction, NULL when the second is 0 or there is none."""
    return F.try_divide(F.sum(part).cast("double"), F.sum(whole).cast("double"))


def stress_episodes(raw_prices: DataFrame, raw_generation: DataFrame) -> DataFrame:
    """Unbroken hours of one area with negative or extreme DE/LU prices, with each zone's share in them.

    A missing hour ends an episode, and so does another flag.  One row per episode and zone: the zone's mean price,
    the hours in which its own price has the episode's flag, and the renewable share of the area's generation.
    """
    prices = hourly_prices(raw_prices)
    flagged = prices.select("area", "hour", stress_flag(F.col("de_lu")).alias("flag")).where("flag IS NOT NULL")
    found = episodes(flagged, ["area", "flag"], "hour", HOUR).select(
        "area", F.col("first").alias("first_hour"), F.col("last").alias("last_hour"), "flag", F.col("slots").alias("hours"))
    seconds = F.explode(F.sequence(F.lit(0).cast("long"), (F.col("hours") - 1) * HOUR, F.lit(HOUR).cast("long")))
    hours = found.withColumn("_after", seconds).withColumn("hour", add_seconds(F.col("first_hour"), F.col("_after")))
    joined = hours.join(prices, ["area", "hour"]).join(hourly_generation(raw_generation), ["area", "hour"], "left")

    figures = []
    for _, zone in CROSS_BORDER_ZONES:
        shared = F.count_if(F.coalesce(stress_flag(F.col(zone)) == F.col("flag"), F.lit(False)))
        figures += [F.avg(F.col(zone).cast("double")).alias(f"mean_{zone}"), shared.alias(f"shared_{zone}")]
    each = joined.groupBy(*found.columns).agg(share("total_renewable_energy", "total_generation").alias("renewable_share"), *figures)
    zones = F.inline(F.array(*[
        F.struct(F.lit(label).alias("country"), F.col(f"mean_{zone}").alias("mean_price"), F.col(f"shared_{zone}").alias("shared_hours"))
        for label, zone in CROSS_BORDER_ZONES]))
    return each.select("area", "first_hour", "last_hour", "flag", "hours", "renewable_share", zones)


def price_stress_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes of negative or extreme DE/LU prices in every area."""
    return stress_episodes(read_table(spark, tables_dir, PRICES.table), read_table(spark, tables_dir, GENERATION.table))


def merit_order_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean DE/LU price and fossil share of all hours whose renewable share lies in the same ten percent, by area."""
    prices = hourly_prices(read_table(spark, tables_dir, PRICES.table)).where("de_lu IS NOT NULL").select("area", "hour", "de_lu")
    hours = prices.join(hourly_generation(read_table(spark, tables_dir, GENERATION.table)), ["area", "hour"]).where("total_generation > 0")
    # Whole tenths of megawatt hours keep the division exact.
    tenth = lambda c: (F.col(c) * 10).cast("decimal(28,0)")
    step = F.floor(tenth("total_renewable_energy") * 10 / tenth("total_generation")).cast("long") * 10
    return (hours.groupBy("area", step.alias("share_from"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(F.col("de_lu").cast("double")).alias("mean_price"),
                 F.count_if(F.col("de_lu") < 0).alias("negative_hours"),
                 share("gen_fossil", "total_generation").alias("fossil_share")))


FORECAST_SOURCES = ("wind_offshore", "wind_onshore", "photovoltaik")


def day_ahead_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily error of the published day-ahead forecast per area and source, over slots that have both values."""
    sides = []
    for feed, stage, side in ((GENERATION_FORECAST, stage_generation_forecast, "f"), (GENERATION, stage_generation, "a")):
        latest = latest_raw(read_table(spark, tables_dir, feed.table), feed)
        # staging counts a missing output as 0, so the raw columns tell what is missing
        known = F.struct(*[F.col(raw).isNotNull().alias(name) for name, raw in zip(feed.staged_names, feed.raw_columns)])
        staged = stage(latest.withColumn("area", F.struct("area", known.alias("known"))))
        sides.append(staged.select("area.area", "timestamp_15min", *[
            F.when(F.col(f"area.known.{s}"), F.col(s)).alias(f"{side}_{s}") for s in FORECAST_SOURCES]))
    values = F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"f_{s}").alias("f"), F.col(f"a_{s}").alias("a")) for s in FORECAST_SOURCES]))
    slots = sides[0].join(sides[1], ["area", "timestamp_15min"]).select("area", utc_date(F.col("timestamp_15min")).alias("energy_date"), values)
    error = (F.col("f") - F.col("a")).cast("double")
    return (slots.where("f IS NOT NULL AND a IS NOT NULL").groupBy("area", "energy_date", "source")
            .agg(F.count(F.lit(1)).alias("slots"), F.sum("f").cast("decimal(20,1)").alias("forecast_total"),
                 F.sum("a").cast("decimal(20,1)").alias("actual_total"), F.avg(error).alias("bias"),
                 F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))


# Reference SQL (DuckDB) ------------------------------------------------------------------------

_HOURS_SQL = (
    f"p AS (SELECT * FROM ({latest_staged_sql(PRICES, None)}) WHERE date_trunc('hour', timestamp_15min) = timestamp_15min), "
    f"g AS (SELECT area, date_trunc('hour', timestamp_15min) AS hour, sum(total_renewable_energy) AS renewable, "
    f"sum(total_generation) AS total, sum({' + '.join(FOSSIL)}) AS fossil FROM ({latest_staged_sql(GENERATION, None)}) GROUP BY ALL)")

MERIT_ORDER_CURVE_SQL = (
    f"WITH {_HOURS_SQL} SELECT p.area, CAST(CAST(renewable * 10 AS HUGEINT) * 10 // CAST(total * 10 AS HUGEINT) * 10 AS BIGINT) AS share_from, "
    "count(*) AS hours, avg(CAST(de_lu AS DOUBLE)) AS mean_price, count(*) FILTER (de_lu < 0) AS negative_hours, "
    "CAST(sum(fossil) AS DOUBLE) / CAST(sum(total) AS DOUBLE) AS fossil_share "
    "FROM p JOIN g ON p.area = g.area AND p.timestamp_15min = g.hour WHERE de_lu IS NOT NULL AND total > 0 GROUP BY ALL")


def _flag_sql(price: str) -> str:
    return f"CASE WHEN {price} < 0 THEN 'Negative' WHEN {price} > 150 THEN 'High Spike' END"


# An hour's place in time less its place among the hours of its flag stays the same within an episode.
PRICE_STRESS_EPISODES_SQL = (
    f"WITH {_HOURS_SQL}, f AS (SELECT *, {_flag_sql('de_lu')} AS flag FROM p), "
    "e AS (SELECT *, epoch(timestamp_15min) // 3600 - row_number() OVER (PARTITION BY area, flag ORDER BY timestamp_15min) AS run "
    "FROM f WHERE flag IS NOT NULL), z AS ("
    + " UNION ALL ".join(f"SELECT area, flag, run, timestamp_15min, '{label}' AS country, {zone} AS price FROM e" for label, zone in CROSS_BORDER_ZONES)
    + ") SELECT z.area, min(timestamp_15min) AS first_hour, max(timestamp_15min) AS last_hour, flag, count(*) AS hours, "
    "CASE WHEN sum(total) <> 0 THEN CAST(sum(renewable) AS DOUBLE) / CAST(sum(total) AS DOUBLE) END AS renewable_share, country, "
    f"avg(CAST(price AS DOUBLE)) AS mean_price, count(*) FILTER ({_flag_sql('price')} = flag) AS shared_hours "
    "FROM z LEFT JOIN g ON z.area = g.area AND z.timestamp_15min = g.hour GROUP BY z.area, flag, run, country")


def _forecast_errors_sql() -> str:
    def side(feed) -> str:
        from wattline.plans.reference_sql import latest_rows
        raw = dict(zip(feed.staged_names, feed.raw_columns))
        latest = latest_rows(feed.table, ["area", "Datum_von"], ["loaded_at", *feed.raw_columns, "Datum_bis"], "Datum_von IS NOT NULL")
        return " UNION ALL ".join(
            f"SELECT area, Datum_von AS slot, '{s}' AS source, {round_text(raw[s])} AS v FROM {latest} WHERE {raw[s]} IS NOT NULL" for s in FORECAST_SOURCES)
    return (f"WITH f AS ({side(GENERATION_FORECAST)}), a AS ({side(GENERATION)}) "
            "SELECT area, CAST(slot AS DATE) AS energy_date, source, count(*) AS slots, CAST(sum(f.v) AS DECIMAL(20,1)) AS forecast_total, "
            "CAST(sum(a.v) AS DECIMAL(20,1)) AS actual_total, avg(CAST(f.v - a.v AS DOUBLE)) AS bias, avg(abs(CAST(f.v - a.v AS DOUBLE))) AS mae, "
            "sqrt(avg(CAST(f.v - a.v AS DOUBLE) ** 2)) AS rmse FROM f JOIN a USING (area, slot, source) GROUP BY ALL")


DAY_AHEAD_FORECAST_ERRORS_SQL = _forecast_errors_sql()
