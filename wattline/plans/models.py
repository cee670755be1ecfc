"""Model jobs on the wide table: training sets, fitting, weights, attribution, scored reports."""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.numbers import null_as_zero, round_half_up, weighted_index
from wattline.functions.times import utc_date, utc_literal
from wattline.ml import attribution
from wattline.ml import models as M
from wattline.ml.holdout import holdout_score
from wattline.operators.dedupe import latest_per_key
from wattline.operators.tables import append
from wattline.plans.feeds import MAIN_AREA, RAW_SUFFIX
from wattline.plans.marts import SOLAR_INDEX_WEIGHTS
from wattline.plans.staging import stage_generation
from wattline.plans.weather import pivot_weather_forecast, weather_actual_15min
from wattline.plans.wide import GENERATION, latest_raw, prefix_columns, wide_table
from wattline.session import ensure_shared_folder, materialize, new_run_folder
from wattline.sources.raw_tables import read_table

GEN = "energy__actual_generation_"


def _wide(spark: SparkSession, tables_dir: str, area: str = MAIN_AREA) -> DataFrame:
    """Wide-table rows with the generation and actual-weather columns the models read."""
    return wide_table(spark, tables_dir, area, parts=(GENERATION.table, "weather_actual"))


def training_rows_solar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National solar output against radiation in six cities, daytime slots only."""
    return M.training_rows_solar(_wide(spark, tables_dir))


def training_rows_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offshore, onshore and total wind output against wind and temperature in six cities."""
    return M.training_rows_wind(_wide(spark, tables_dir))


def saved_models(spark: SparkSession, tables_dir: str) -> str:
    """Where the models of one folder of tables are kept between runs, below the session's shared folder."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{ensure_shared_folder(spark).rstrip('/')}/wattline/saved-models/{key}"


def _train(spark: SparkSession, tables_dir: str, spec: M.ModelSpec, models_root: str | None = None,
           wide: DataFrame | None = None):
    wide = wide if wide is not None else _wide(spark, tables_dir)
    rows = materialize(M.training_rows_solar(wide) if spec is M.SOLAR else M.training_rows_wind(wide))
    root = models_root or saved_models(spark, tables_dir)
    model, report = M.train_and_save(rows, spec, root)
    return model, report, rows, root


def saved_or_trained(spark: SparkSession, tables_dir: str, spec: M.ModelSpec, models_root: str | None = None,
                     wide: DataFrame | None = None) -> PipelineModel:
    """The current saved model; only one that was never saved is trained."""
    root = models_root or saved_models(spark, tables_dir)
    if M.saved_path(root, spec) is None:
        return _train(spark, tables_dir, spec, root, wide)[0]
    return M.load(root, spec)


def train_solar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the linear solar model; one summary row."""
    return _train(spark, tables_dir, M.SOLAR)[1]


def train_wind_offshore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the offshore wind trees; one summary row."""
    return _train(spark, tables_dir, M.WIND_OFFSHORE)[1]


def train_wind_onshore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the onshore wind trees; one summary row."""
    return _train(spark, tables_dir, M.WIND_ONSHORE)[1]


def train_wind_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the total wind trees; one summary row."""
    return _train(spark, tables_dir, M.WIND_TOTAL)[1]


def linear_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the fitted solar model per feature, plus the intercept."""
    return M.linear_weights(saved_or_trained(spark, tables_dir, M.SOLAR), M.SOLAR)


def solar_importance(weights: DataFrame) -> DataFrame:
    """Each weight as a signed percentage of the sum of weights (intercept left out)."""
    features = weights.where(F.col("processed_input") != "__INTERCEPT__")
    total = features.agg(F.sum("weight").alias("_total"))
    pct = F.round(F.try_divide(F.col("weight"), F.col("_total")) * 100, 2)
    return (features.crossJoin(F.broadcast(total))
            .select(F.col("processed_input").alias("city_weather_station"),
                    pct.cast("double").alias("importance_percentage"))
            .orderBy(F.desc_nulls_last("importance_percentage"), "city_weather_station"))


def mart_solar_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return solar_importance(linear_weights(spark, tables_dir))


def global_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute exact contribution of each feature of the total-wind model."""
    model, _, rows, root = _train(spark, tables_dir, M.WIND_TOTAL)
    means = M.feature_means(rows, M.WIND_TOTAL.features)
    return attribution.mean_abs_attribution(spark, M.saved_path(root, M.WIND_TOTAL), M.WIND_TOTAL,
                                            rows, means)


# Labels of the regions a feature name points to, first match wins.
REGION_LABELS = (
    ("hamburg", "1 | Hamburg Region"),
    ("rostock", "2 | Rostock Region"),
    ("kiel", "3 | Kiel Region"),
    ("berlin", "4 | Berlin Region"),
    ("freiburg", "5 | Freiburg Region"),
    ("muenchen", "6 | Munich Region"),
)
OTHER_REGION = "7 | Unknown/Other"


def region_label(feature):
    label = F.lit(OTHER_REGION)
    for needle, name in reversed(REGION_LABELS):
        label = F.when(feature.contains(needle), F.lit(name)).otherwise(label)
    return label


def wind_importance(scores: DataFrame) -> DataFrame:
    """Attribution summed by region, as a percentage of the total, largest first."""
    by_region = (scores.groupBy(region_label(F.col("feature")).alias("regional_driver"))
                 .agg(F.sum("attribution").alias("_score")))
    total = by_region.agg(F.sum("_score").alias("_total"))
    pct = F.round(F.try_divide(F.col("_score"), F.col("_total")) * 100, 2)
    return (by_region.crossJoin(F.broadcast(total))
            .select("regional_driver", pct.cast("double").alias("importance_percentage"))
            .orderBy(F.desc_nulls_last("importance_percentage"), "regional_driver"))


def mart_wind_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_importance(global_attribution(spark, tables_dir))


def wind_prediction(wide: DataFrame, offshore, onshore) -> DataFrame:
    """Actual wind beside the offshore and onshore predictions and their sum."""
    scored = M.predict(onshore, M.predict(offshore, wide))
    off, on = F.col("predicted_gen_wind_offshore"), F.col("predicted_gen_wind_onshore")
    return scored.select(
        "timestamp_15min",
        (F.col(f"{GEN}wind_offshore") + F.col(f"{GEN}wind_onshore")).cast("decimal(11,1)")
        .alias("gen_wind_actual"),
        off.alias("predicted_gen_wind_offshore"), on.alias("predicted_gen_wind_onshore"),
        (off + on).alias("gen_wind_ml_predicted"))


def mart_wind_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: actual wind and the two tree models' predictions; stored as a table."""
    wide = materialize(_wide(spark, tables_dir))
    offshore, onshore = (saved_or_trained(spark, tables_dir, spec, wide=wide) for spec in (M.WIND_OFFSHORE, M.WIND_ONSHORE))
    path = f"{new_run_folder(spark, 'reports')}/mart_wind_prediction"
    wind_prediction(wide, offshore, onshore).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SPEED_CITIES = ("rostock", "muenchen", "freiburg_im_breisgau", "hamburg", "kiel", "berlin")


def weather_generation(wide: DataFrame, total_model) -> DataFrame:
    """Actual and predicted wind, wind speeds, solar output and the radiation index per slot."""
    scored = M.predict(total_model, wide)
    return scored.select(
        "timestamp_15min",
        utc_date(F.col("timestamp_15min")).alias("energy_date"),
        f"{GEN}wind_onshore", f"{GEN}wind_offshore",
        *[f"weather__actual_wind_speed_100m_{c}" for c in SPEED_CITIES],
        F.col("predicted_actual_wind_generation").alias("gen_wind_ml_predicted"),
        F.coalesce(F.col(f"{GEN}photovoltaik"), F.lit(0).cast("decimal(10,1)"))
        .cast("decimal(10,1)").alias("gen_solar_actual"),
        weighted_index(dict(SOLAR_INDEX_WEIGHTS)).cast("decimal(16,3)")
        .alias("ai_weighted_national_solar_index"),
    ).withColumnsRenamed({f"{GEN}wind_onshore": "energy__actual_generation_wind_onshore",
                          f"{GEN}wind_offshore": "energy__actual_generation_wind_offshore"})


def mart_weather_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: wind actual vs. total-wind model, wind speeds, solar and radiation index."""
    wide = materialize(_wide(spark, tables_dir))
    return weather_generation(wide, saved_or_trained(spark, tables_dir, M.WIND_TOTAL, wide=wide))


def outlook(forecast: DataFrame, generation: DataFrame, offshore, onshore, solar) -> DataFrame:
    """Predicted wind and solar output per slot of the forecast weather, beside actual output where it is known.

    The models were trained on actual weather; each feature takes the forecast of the same measure and city, and a
    missing one the feature's training mean.
    """
    scored = prefix_columns(forecast, M.WIDE_ACTUAL)
    for model in (offshore, onshore, solar):
        scored = M.predict(model, scored)
    off, on = F.col("predicted_gen_wind_offshore"), F.col("predicted_gen_wind_onshore")
    predicted = scored.select(
        "timestamp_15min", off.alias("predicted_wind_offshore"), on.alias("predicted_wind_onshore"),
        (off + on).alias("predicted_wind"), F.col("predicted_actual_solar_generation").alias("predicted_solar"))
    actual = generation.select(
        "timestamp_15min", (F.col("wind_offshore") + F.col("wind_onshore")).cast("decimal(11,1)").alias("actual_wind"),
        F.col("photovoltaik").alias("actual_solar"))
    return predicted.join(actual, "timestamp_15min", "left")


def generation_outlook(spark: SparkSession, tables_dir: str, models_root: str | None = None, area: str = MAIN_AREA) -> DataFrame:
    """Output expected from forecast weather, by the saved models; a model is trained only if none was saved."""
    models = [saved_or_trained(spark, tables_dir, spec, models_root) for spec in (M.WIND_OFFSHORE, M.WIND_ONSHORE, M.SOLAR)]
    raw = read_table(spark, tables_dir, GENERATION.table).where(F.col("area") == F.lit(area))
    return outlook(pivot_weather_forecast(spark, tables_dir), stage_generation(latest_raw(raw, GENERATION)), *models)


# Model quality --------------------------------------------------------------------------------

WIND_MODELS = (M.WIND_OFFSHORE, M.WIND_ONSHORE, M.WIND_TOTAL)
SCORES = "data_set string, model string, n_train long, n_test long, mean_rmse double, model_rmse double"


def metered_training_rows(metered: DataFrame, station_weather: DataFrame, area: str = MAIN_AREA) -> DataFrame:
    """The columns of the wind training set, from metered output and the weather measured at stations."""
    raw = [f"{stem}{RAW_SUFFIX}" for stem in ("Wind_Offshore", "Wind_Onshore")]
    latest = latest_per_key(metered.where(F.col("area") == F.lit(area)), ["area", "Datum_von"], ["loaded_at", *raw])
    output = latest.select(F.col("Datum_von").alias("timestamp_15min"), *[
        round_half_up(null_as_zero(F.col(c))).alias(f"{GEN}{name}") for c, name in zip(raw, ("wind_offshore", "wind_onshore"))])
    features = prefix_columns(weather_actual_15min(station_weather), M.WIDE_ACTUAL)
    return M.training_rows_wind(output.join(features, "timestamp_15min", "left"))


def model_holdout_scores(spark: SparkSession, tables_dir: str, scores_path: str | None = None) -> DataFrame:
    """Score each wind model and the plain mean on the latest fifth of slots, on the feeds and on metered output.

    The scores are appended, with run time and settings, to a table that stays from run to run.
    """
    metered = metered_training_rows(read_table(spark, tables_dir, "metered_wind_output"), read_table(spark, tables_dir, "station_weather"))
    data_sets = {"feeds": materialize(training_rows_wind(spark, tables_dir)), "metered": materialize(metered)}
    tasks = [(name, spec) for name in data_sets for spec in WIND_MODELS]
    with ThreadPoolExecutor(len(tasks)) as pool:  # the fits are many small jobs, which run side by side
        found = list(pool.map(lambda task: holdout_score(data_sets[task[0]], task[1]), tasks))
    rows = [(name, r.model, r.n_train, r.n_test, r.mean_rmse, r.model_rmse, r.settings) for (name, _), r in zip(tasks, found)]
    scores = spark.createDataFrame(rows, f"{SCORES}, settings string")
    path = scores_path or f"{saved_models(spark, tables_dir)}/holdout_scores"
    append(scores.withColumn("scored_at", utc_literal(dt.datetime.now(dt.timezone.utc))), path)
    return scores.drop("settings")


# Reference SQL (DuckDB) for the training sets -------------------------------------------------

def _training_sql(select: str, where: str) -> str:
    from wattline.plans.marts import MAIN_SPINE_SQL, latest_staged_sql
    from wattline.plans.weather import PIVOT_WEATHER_ACTUAL_SQL
    from wattline.plans.feeds import GENERATION as GENERATION_FEED
    return (f"WITH spine AS ({MAIN_SPINE_SQL}), gen AS ({latest_staged_sql(GENERATION_FEED, MAIN_AREA)}), "
            f"wa AS ({PIVOT_WEATHER_ACTUAL_SQL}) SELECT spine.timestamp_15min, {select} FROM spine "
            "LEFT JOIN gen USING (timestamp_15min) LEFT JOIN wa USING (timestamp_15min) "
            f"WHERE {where}")


def _feature_sql(features) -> str:
    return ", ".join(f"wa.{f[len(M.WIDE_ACTUAL):]} AS {f}" for f in features)


TRAINING_ROWS_SOLAR_SQL = _training_sql(
    "CAST(coalesce(gen.photovoltaik, 0) AS DECIMAL(10,1)) AS actual_solar_generation, "
    + _feature_sql(M.SOLAR_FEATURES), "coalesce(gen.photovoltaik, 0) > 0")
TRAINING_ROWS_WIND_SQL = _training_sql(
    "gen.wind_offshore AS gen_wind_offshore, gen.wind_onshore AS gen_wind_onshore, "
    "CAST(gen.wind_offshore + gen.wind_onshore AS DECIMAL(11,1)) AS actual_wind_generation, "
    + _feature_sql(M.WIND_FEATURES), "gen.wind_onshore IS NOT NULL")
