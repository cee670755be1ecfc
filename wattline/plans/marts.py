"""Reports on the wide table and on the staged feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import safe_ratio, threshold_flag, weighted_index
from wattline.functions.times import utc_date, utc_hour
from wattline.operators.spine import time_spine
from wattline.plans.feeds import CONSUMPTION, GENERATION, MAIN_AREA, PRICES
from wattline.plans.staging import stage_consumption, stage_generation, stage_prices
from wattline.plans.wide import energy_wide_table, latest_raw
from wattline.sources.raw_tables import read_table

GEN = GENERATION.wide_prefix
PRICE = PRICES.wide_prefix
LOAD = CONSUMPTION.wide_prefix
def _zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("decimal(10,1)"))


# Daily KPIs ---------------------------------------------------------------------------

def daily_kpis(slots: DataFrame, group_cols: Sequence[str], price: str, generation: str,
               renewable: str, residual: str, ts: str = "timestamp_15min") -> DataFrame:
    """Generation-weighted price, price range, peak residual load, generation and share per day.

    ``SUM(price * generation)`` skips slots without a price while ``SUM(generation)``
    counts them, as the weighted mean is defined over all generation.  The flag
    uses the unrounded mean; a NULL mean is ``Normal``.
    """
    p, g, r, q = F.col(price), F.col(generation), F.col(renewable), F.col(residual)
    daily = (slots.groupBy(*group_cols, utc_date(F.col(ts)).alias("energy_date"))
             .agg(F.sum(r).alias("total_renewable_gen"),
                  F.sum(g).alias("total_daily_gen"),
                  F.try_divide(F.sum(p * g), F.sum(g)).alias("_avg_price"),
                  F.max(q).alias("_peak"),
                  F.min(p).alias("_min_price"),
                  F.max(p).alias("_max_price")))
    return daily.select(
        *group_cols, "energy_date",
        F.col("total_renewable_gen").cast("decimal(20,1)").alias("total_renewable_gen"),
        F.col("total_daily_gen").cast("decimal(20,1)").alias("total_daily_gen"),
        F.round("_avg_price", 2).cast("decimal(38,2)").alias("avg_price_de_lu"),
        F.round("_peak", 2).cast("decimal(38,2)").alias("peak_residual_load"),
        F.round("_min_price", 2).cast("decimal(38,2)").alias("min_price_de_lu"),
        F.round("_max_price", 2).cast("decimal(38,2)").alias("max_price_de_lu"),
        safe_ratio(F.col("total_renewable_gen"), F.col("total_daily_gen"), 4)
        .cast("decimal(38,4)").alias("renewable_share_pct"),
        threshold_flag(F.col("_avg_price")).alias("price_status_flag"),
    )


def daily_kpis_from_wide(wide: DataFrame) -> DataFrame:
    return daily_kpis(wide, [], f"{PRICE}de_lu", f"{GEN}total_generation",
                      f"{GEN}total_renewable_energy", f"{LOAD}residuallast")


def mart_daily_kpis(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA) -> DataFrame:
    """Daily executive figures of one area from the wide table."""
    parts = (CONSUMPTION.table, GENERATION.table, PRICES.table)
    return daily_kpis_from_wide(energy_wide_table(spark, tables_dir, area, parts))


def per_area_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily executive figures for every area, from the energy feeds alone.

    Each area's slots run from its first to last consumption start; the latest
    staged generation, price and consumption rows join by (area, slot).
    """
    consumption_raw = read_table(spark, tables_dir, CONSUMPTION.table)
    spine = time_spine(consumption_raw, "Datum_von", ["area"])
    gen = stage_generation(latest_raw(read_table(spark, tables_dir, GENERATION.table), GENERATION)) \
        .select("area", "timestamp_15min", "total_generation", "total_renewable_energy")
    prices = stage_prices(latest_raw(read_table(spark, tables_dir, PRICES.table), PRICES)) \
        .select("area", "timestamp_15min", "de_lu")
    load = stage_consumption(latest_raw(consumption_raw, CONSUMPTION)) \
        .select("area", "timestamp_15min", "residuallast")
    keys = ["area", "timestamp_15min"]
    slots = spine.join(gen, keys, "left").join(prices, keys, "left").join(load, keys, "left")
    return daily_kpis(slots, ["area"], "de_lu", "total_generation", "total_renewable_energy",
                      "residuallast")


# Generation stack -----------------------------------------------------------------------

STACK_LAYERS = (
    ("gen_nuclear", ("kernenergie",), "decimal(10,1)"),
    ("gen_fossil", ("braunkohle", "steinkohle", "erdgas"), "decimal(12,1)"),
    ("gen_dispatchable_renewable", ("biomasse", "wasserkraft", "sonstige_erneuerbare"),
     "decimal(12,1)"),
    ("gen_wind", ("wind_onshore", "wind_offshore"), "decimal(11,1)"),
    ("gen_solar", ("photovoltaik",), "decimal(10,1)"),
)


def generation_stack(wide: DataFrame) -> DataFrame:
    """DE/LU price beside five generation layers; layers count NULL sources as 0."""
    layers = []
    for name, parts, dtype in STACK_LAYERS:
        total = _zero_if_null(f"{GEN}{parts[0]}")
        for part in parts[1:]:
            total = total + _zero_if_null(f"{GEN}{part}")
        layers.append(total.cast(dtype).alias(name))
    return wide.select(
        "timestamp_15min",
        utc_date(F.col("timestamp_15min")).alias("energy_date"),
        F.col(f"{PRICE}de_lu").cast("decimal(10,1)").alias("price_de_lu"),
        *layers,
    )


def mart_generation_stack(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA) -> DataFrame:
    """Per quarter hour: price and generation layers for a stacked chart."""
    return generation_stack(energy_wide_table(spark, tables_dir, area, (GENERATION.table, PRICES.table)))


# Cross-border prices --------------------------------------------------------------------

# Chart labels of the six neighbouring zones, with their staged price columns.
CROSS_BORDER_ZONES = (
    ("1 - NL", "niederlande"),
    ("2 - DE/LU", "de_lu"),
    ("3 - BE", "belgien"),
    ("4 - FR", "frankreich"),
    ("5 - CH", "schweiz"),
    ("6 - AT", "oesterreich"),
)


def stack_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]],
                  label: str, value: str, dtype: str) -> DataFrame:
    """Columns to (label, value) rows in one pass, leaving out NULL values."""
    renamed = df.select(*ids, *[F.col(c).cast(dtype).alias(lbl) for lbl, c in columns])
    long = renamed.unpivot(list(ids), [lbl for lbl, _ in columns], label, value)
    return long.where(F.col(value).isNotNull())


def cross_border_prices(wide: DataFrame) -> DataFrame:
    long = stack_columns(wide, ["timestamp_15min"],
                         [(lbl, f"{PRICE}{c}") for lbl, c in CROSS_BORDER_ZONES],
                         "country", "price", "decimal(10,1)")
    return long.select(
        "timestamp_15min",
        utc_date(F.col("timestamp_15min")).alias("energy_date"),
        utc_hour(F.col("timestamp_15min")).alias("hour_of_day"),
        "country", "price",
    )


def mart_cross_border_prices(spark: SparkSession, tables_dir: str,
                             area: str = MAIN_AREA) -> DataFrame:
    """Non-missing prices of six zones in long form with UTC date and hour."""
    return cross_border_prices(energy_wide_table(spark, tables_dir, area, (PRICES.table,)))


HEATMAP_COLUMNS = (("1 - NL", "nl"), ("2 - DE/LU", "de_lu"), ("3 - BE", "be"),
                   ("4 - FR", "fr"), ("5 - CH", "ch"), ("6 - AT", "at"))


def heatmap(cross_border: DataFrame) -> DataFrame:
    """Date x hour matrix of mean prices, one column per zone."""
    return (cross_border.groupBy("energy_date", "hour_of_day")
            .agg(*[F.avg(F.when(F.col("country") == F.lit(lbl), F.col("price").cast("double")))
                   .alias(name) for lbl, name in HEATMAP_COLUMNS]))


def price_heatmap(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA) -> DataFrame:
    """Mean hourly prices of the six zones by date and hour."""
    return heatmap(mart_cross_border_prices(spark, tables_dir, area))


# Reports on the staged feeds ------------------------------------------------------------

def priced_slot_weighted_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily generation-weighted DE/LU price per area over slots with both price and generation."""
    gen = stage_generation(latest_raw(read_table(spark, tables_dir, GENERATION.table), GENERATION)) \
        .select("area", "timestamp_15min", F.col("total_generation").alias("g"))
    prices = stage_prices(latest_raw(read_table(spark, tables_dir, PRICES.table), PRICES)) \
        .select("area", "timestamp_15min", F.col("de_lu").alias("p"))
    slots = (prices.join(gen, ["area", "timestamp_15min"], "inner")
             .where(F.col("p").isNotNull() & F.col("g").isNotNull()))
    return (slots.groupBy("area", utc_date(F.col("timestamp_15min")).alias("energy_date"))
            .agg(F.try_divide(F.sum(F.col("p") * F.col("g")).cast("double"),
                              F.sum("g").cast("double")).alias("weighted_price"),
                 F.count(F.lit(1)).alias("slots"),
                 F.avg(F.col("p").cast("double")).alias("plain_mean")))


def zone_prices_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone price of every area in long form, leaving out missing prices."""
    staged = stage_prices(latest_raw(read_table(spark, tables_dir, PRICES.table), PRICES))
    return stack_columns(staged, ["area", "timestamp_15min"],
                         [(z, z) for z in PRICES.staged_names], "zone", "price", "decimal(10,1)")


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sum, minimum, maximum and count of each staged consumption measure per area."""
    staged = stage_consumption(latest_raw(read_table(spark, tables_dir, CONSUMPTION.table),
                                          CONSUMPTION))
    long = staged.unpivot(["area", "timestamp_15min"], list(CONSUMPTION.staged_names),
                          "measure", "value")
    return (long.groupBy("area", utc_date(F.col("timestamp_15min")).alias("energy_date"), "measure")
            .agg(F.sum("value").cast("decimal(20,1)").alias("total"),
                 F.min("value").cast("decimal(10,1)").alias("low"),
                 F.max("value").cast("decimal(10,1)").alias("high"),
                 F.count("value").alias("slots")))


# Weather versus generation ----------------------------------------------------------------

# Weights of the national radiation index: share of solar capacity near each city.
SOLAR_INDEX_WEIGHTS = (
    ("weather__actual_solar_radiation_berlin", "0.32"),
    ("weather__actual_solar_radiation_muenchen", "0.27"),
    ("weather__actual_solar_radiation_hamburg", "0.21"),
    ("weather__actual_solar_radiation_freiburg_im_breisgau", "0.17"),
)


# Reference SQL (DuckDB) ----------------------------------------------------------------------

def latest_staged_sql(feed, area: str | None) -> str:
    from wattline.plans.reference_sql import latest_rows
    from wattline.plans.staging import staged_feed_sql
    where = "Datum_von IS NOT NULL" + (f" AND area = '{area}'" if area else "")
    latest = latest_rows(feed.table, ["area", "Datum_von"], ["loaded_at", *feed.raw_columns, "Datum_bis"],
                         where)
    return staged_feed_sql(feed, latest)


def _kpi_select(group: str) -> str:
    from wattline.plans.reference_sql import rounded_ratio, tenths
    pg = f"sum({tenths('p')} * {tenths('g')})"
    d = f"(10 * sum({tenths('g')}))"
    avg = rounded_ratio(pg, d, 2)
    flag = (f"CASE WHEN {d} IS NULL OR {d} = 0 THEN 'Normal' "
            f"WHEN sign({pg}) * sign({d}) < 0 THEN 'Negative' "
            f"WHEN ({d} > 0 AND {pg} > 150 * {d}) OR ({d} < 0 AND {pg} < 150 * {d}) THEN 'High Spike' "
            f"ELSE 'Normal' END")
    return (f"SELECT {group}CAST(timestamp_15min AS DATE) AS energy_date, "
            f"CAST(sum(r) AS DECIMAL(20,1)) AS total_renewable_gen, "
            f"CAST(sum(g) AS DECIMAL(20,1)) AS total_daily_gen, {avg} AS avg_price_de_lu, "
            f"CAST(max(q) AS DECIMAL(38,2)) AS peak_residual_load, "
            f"CAST(min(p) AS DECIMAL(38,2)) AS min_price_de_lu, "
            f"CAST(max(p) AS DECIMAL(38,2)) AS max_price_de_lu, "
            f"{rounded_ratio(f'sum({tenths(chr(114))})', f'sum({tenths(chr(103))})', 4)} "
            f"AS renewable_share_pct, {flag} AS price_status_flag")


def _kpi_slots_sql(spine: str, area: str | None, keys: str) -> str:
    return (f"WITH spine AS ({spine}), "
            f"gen AS ({latest_staged_sql(GENERATION, area)}), "
            f"prices AS ({latest_staged_sql(PRICES, area)}), "
            f"cons AS ({latest_staged_sql(CONSUMPTION, area)}), "
            f"slots AS (SELECT spine.*, prices.de_lu AS p, gen.total_generation AS g, "
            f"gen.total_renewable_energy AS r, cons.residuallast AS q FROM spine "
            f"LEFT JOIN gen USING ({keys}) LEFT JOIN prices USING ({keys}) "
            f"LEFT JOIN cons USING ({keys})) ")


DAILY_KPIS_SQL = (
    _kpi_slots_sql(
        "SELECT lo + k * INTERVAL 15 MINUTE AS timestamp_15min FROM "
        f"(SELECT (SELECT min(Datum_von) FROM actual_consumption WHERE area = '{MAIN_AREA}') AS lo, "
        "(SELECT max(date) FROM historical_weather) AS hi) b, "
        "range(0, CAST(epoch(hi - lo) / 900 AS BIGINT) + 1) r(k) WHERE lo <= hi",
        MAIN_AREA, "timestamp_15min")
    + _kpi_select("") + " FROM slots GROUP BY energy_date")

PER_AREA_DAILY_KPIS_SQL = (
    _kpi_slots_sql(
        "SELECT area, lo + k * INTERVAL 15 MINUTE AS timestamp_15min FROM "
        "(SELECT area, min(Datum_von) AS lo, max(Datum_von) AS hi FROM actual_consumption "
        "WHERE Datum_von IS NOT NULL GROUP BY area) b, "
        "range(0, CAST(epoch(hi - lo) / 900 AS BIGINT) + 1) r(k)",
        None, "area, timestamp_15min")
    + _kpi_select("area, ") + " FROM slots GROUP BY area, energy_date")

DAILY_ROLLUP_SQL = (
    f"WITH staged AS ({latest_staged_sql(CONSUMPTION, None)}), "
    "long AS (" + " UNION ALL ".join(
        f"SELECT area, timestamp_15min, '{m}' AS measure, {m} AS value FROM staged"
        for m in CONSUMPTION.staged_names) + ") "
    "SELECT area, CAST(timestamp_15min AS DATE) AS energy_date, measure, "
    "CAST(sum(value) AS DECIMAL(20,1)) AS total, CAST(min(value) AS DECIMAL(10,1)) AS low, "
    "CAST(max(value) AS DECIMAL(10,1)) AS high, count(value) AS slots "
    "FROM long GROUP BY area, energy_date, measure")

ZONE_PRICES_LONG_SQL = (
    f"WITH staged AS ({latest_staged_sql(PRICES, None)}) "
    + " UNION ALL ".join(f"SELECT area, timestamp_15min, '{z}' AS zone, {z} AS price FROM staged "
                         f"WHERE {z} IS NOT NULL" for z in PRICES.staged_names))

MAIN_SPINE_SQL = (
    "SELECT lo + k * INTERVAL 15 MINUTE AS timestamp_15min FROM "
    f"(SELECT (SELECT min(Datum_von) FROM actual_consumption WHERE area = '{MAIN_AREA}') AS lo, "
    "(SELECT max(date) FROM historical_weather) AS hi) b, "
    "range(0, CAST(epoch(hi - lo) / 900 AS BIGINT) + 1) r(k) WHERE lo <= hi")


def _stack_sql() -> str:
    layers = ", ".join(
        "CAST(" + " + ".join(f"coalesce(gen.{p}, 0)" for p in parts) + f" AS {dtype.upper()}) AS {name}"
        for name, parts, dtype in STACK_LAYERS)
    return (f"WITH spine AS ({MAIN_SPINE_SQL}), gen AS ({latest_staged_sql(GENERATION, MAIN_AREA)}), "
            f"prices AS ({latest_staged_sql(PRICES, MAIN_AREA)}) "
            f"SELECT spine.timestamp_15min, CAST(spine.timestamp_15min AS DATE) AS energy_date, "
            f"prices.de_lu AS price_de_lu, {layers} FROM spine "
            f"LEFT JOIN gen USING (timestamp_15min) LEFT JOIN prices USING (timestamp_15min)")


def _cross_border_sql() -> str:
    rows = " UNION ALL ".join(
        f"SELECT timestamp_15min, '{label}' AS country, prices.{col} AS price FROM spine "
        f"JOIN prices USING (timestamp_15min) WHERE prices.{col} IS NOT NULL"
        for label, col in CROSS_BORDER_ZONES)
    return (f"WITH spine AS ({MAIN_SPINE_SQL}), prices AS ({latest_staged_sql(PRICES, MAIN_AREA)}), "
            f"long AS ({rows}) SELECT timestamp_15min, CAST(timestamp_15min AS DATE) AS energy_date, "
            f"CAST(hour(timestamp_15min) AS INTEGER) AS hour_of_day, country, price FROM long")


GENERATION_STACK_SQL = _stack_sql()
CROSS_BORDER_PRICES_SQL = _cross_border_sql()
PRICE_HEATMAP_SQL = (
    f"SELECT energy_date, hour_of_day, "
    + ", ".join(f"avg(CASE WHEN country = '{label}' THEN CAST(price AS DOUBLE) END) AS {name}"
                for label, name in HEATMAP_COLUMNS)
    + f" FROM ({CROSS_BORDER_PRICES_SQL}) GROUP BY energy_date, hour_of_day")
PRICED_SLOT_WEIGHTED_PRICE_SQL = (
    f"WITH gen AS ({latest_staged_sql(GENERATION, None)}), prices AS ({latest_staged_sql(PRICES, None)}), "
    "slots AS (SELECT prices.area, prices.timestamp_15min, prices.de_lu AS p, gen.total_generation AS g "
    "FROM prices JOIN gen USING (area, timestamp_15min) WHERE prices.de_lu IS NOT NULL "
    "AND gen.total_generation IS NOT NULL) "
    "SELECT area, CAST(timestamp_15min AS DATE) AS energy_date, "
    "CASE WHEN sum(g) = 0 THEN NULL ELSE CAST(sum(p * g) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END "
    "AS weighted_price, count(*) AS slots, avg(CAST(p AS DOUBLE)) AS plain_mean "
    "FROM slots GROUP BY area, energy_date")
