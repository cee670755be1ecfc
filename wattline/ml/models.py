"""Training sets, model fitting, scoring and weights for the solar and wind models.

Models are Spark ML pipelines: a mean imputer (means of the training rows,
stored with the model so scoring imputes the same way), a vector assembler and
the regressor.  Fitting runs as distributed Spark jobs; the fitted pipeline is
saved as the current version of the model's name.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.tables import table_exists

WIDE_ACTUAL = "weather__actual_"
GEN = "energy__actual_generation_"

SOLAR_CITIES = ("muenchen", "freiburg_im_breisgau", "berlin", "hamburg", "rostock", "kiel")
SOLAR_FEATURES = tuple(f"{WIDE_ACTUAL}solar_radiation_{c}" for c in SOLAR_CITIES)

WIND_CITIES = ("hamburg", "rostock", "kiel", "berlin", "muenchen", "freiburg_im_breisgau")
WIND_MEASURES = ("wind_speed_100m", "wind_direction_100m", "temperature_2m")
WIND_FEATURES = tuple(f"{WIDE_ACTUAL}{m}_{c}" for c in WIND_CITIES for m in WIND_MEASURES)
OFFSHORE_FEATURES = WIND_FEATURES[:9]

VERSIONS = "model string, path string, saved_at long, settings string"
FEATURE_PREFIX = "_x_"
VECTOR = "_features"


@dataclass(frozen=True)
class TreeSettings:
    """Boosted-tree settings; recorded next to every saved tree model."""
    max_iter: int = 20
    max_depth: int = 6
    step_size: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class ModelSpec:
    name: str
    label: str
    features: tuple
    kind: str  # "linear" or "trees"


SOLAR = ModelSpec("solar_capacity_model", "actual_solar_generation", SOLAR_FEATURES, "linear")
WIND_OFFSHORE = ModelSpec("wind_offshore_model", "gen_wind_offshore", OFFSHORE_FEATURES, "trees")
WIND_ONSHORE = ModelSpec("wind_onshore_model", "gen_wind_onshore", WIND_FEATURES, "trees")
WIND_TOTAL = ModelSpec("wind_capacity_model", "actual_wind_generation", WIND_FEATURES, "trees")


# Training sets ------------------------------------------------------------------------------

def training_rows_solar(wide: DataFrame) -> DataFrame:
    """Slots with solar output above 0 (NULL as 0), against radiation in six cities."""
    solar = F.coalesce(F.col(f"{GEN}photovoltaik"), F.lit(0).cast("decimal(10,1)"))
    return (wide.where(solar > 0)
            .select("timestamp_15min", solar.cast("decimal(10,1)").alias(SOLAR.label),
                    *SOLAR_FEATURES))


def training_rows_wind(wide: DataFrame) -> DataFrame:
    """Slots with a generation row, against wind and temperature in six cities."""
    off, on = F.col(f"{GEN}wind_offshore"), F.col(f"{GEN}wind_onshore")
    return (wide.where(on.isNotNull())
            .select("timestamp_15min", off.alias("gen_wind_offshore"), on.alias("gen_wind_onshore"),
                    (off + on).cast("decimal(11,1)").alias("actual_wind_generation"),
                    *WIND_FEATURES))


# Fitting --------------------------------------------------------------------------------------

def feature_means(rows: DataFrame, features) -> dict[str, float]:
    """Training mean of every feature (0 for a feature without any value)."""
    means = rows.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).first()
    return {f: (float(means[f]) if means[f] is not None else 0.0) for f in features}


def mean_imputer(means: dict[str, float]) -> SQLTransformer:
    """A pipeline stage that fills NULL features with fixed training means."""
    filled = ", ".join(f"COALESCE(CAST(`{f}` AS DOUBLE), CAST({repr(m)} AS DOUBLE)) "
                       f"AS `{FEATURE_PREFIX}{f}`" for f, m in means.items())
    return SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")


def prediction_column(spec: ModelSpec) -> str:
    return f"predicted_{spec.label}"


def build_pipeline(spec: ModelSpec, means: dict[str, float],
                   settings: TreeSettings = TreeSettings()) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"{FEATURE_PREFIX}{f}" for f in spec.features],
                                outputCol=VECTOR)
    if spec.kind == "linear":
        regressor = LinearRegression(featuresCol=VECTOR, labelCol="_label",
                                     predictionCol=prediction_column(spec), solver="normal",
                                     regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                                     standardization=False)
    else:
        regressor = GBTRegressor(featuresCol=VECTOR, labelCol="_label",
                                 predictionCol=prediction_column(spec), maxIter=settings.max_iter,
                                 maxDepth=settings.max_depth, stepSize=settings.step_size,
                                 seed=settings.seed)
    return Pipeline(stages=[mean_imputer(means), assembler, regressor])


def fit(rows: DataFrame, spec: ModelSpec, settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit the model on training rows (label cast to double, features imputed)."""
    train = rows.withColumn("_label", F.col(spec.label).cast("double"))
    means = feature_means(train, spec.features)
    return build_pipeline(spec, means, settings).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score every row, keeping all input columns and adding ``predicted_<label>``.

    Helper columns of the pipeline are dropped so a second model can score the
    result again.
    """
    scored = model.transform(rows)
    helpers = [c for c in scored.columns if c.startswith(FEATURE_PREFIX) or c == VECTOR]
    return scored.drop(*helpers)


def summary(model: PipelineModel, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row: rows, features, RMSE of the label mean and RMSE of the model on the rows."""
    scored = predict(model, rows)
    y, p = F.col(spec.label).cast("double"), F.col(prediction_column(spec))
    return scored.agg(
        F.lit(spec.name).alias("model"), F.lit(spec.label).alias("label"),
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(spec.features)).cast("int").alias("n_features"),
        F.stddev_pop(y).alias("baseline_rmse"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("train_rmse"),
    )


def save(model: PipelineModel, models_root: str, spec: ModelSpec,
         settings: TreeSettings | None = None) -> str:
    """Save a new version of the model and make it the current one; returns its folder.

    Each version has a folder of its own.  The table ``<models_root>/versions`` names it, with the settings, once it is
    complete, so a reader always finds a whole model, and earlier versions stay.
    """
    root = models_root.rstrip("/")
    path = f"{root}/{spec.name}/{uuid.uuid4().hex}"
    model.write().save(path)
    record = {"label": spec.label, "features": list(spec.features), "kind": spec.kind,
              **(asdict(settings) if settings and spec.kind == "trees" else {})}
    row = [(spec.name, path, time.time_ns(), json.dumps(record))]
    SparkSession.getActiveSession().createDataFrame(row, VERSIONS).write.mode("append").parquet(f"{root}/versions")
    return path


def saved_path(models_root: str, spec: ModelSpec) -> str | None:
    """Folder of the model's current version, or None if it was never saved."""
    spark, versions = SparkSession.getActiveSession(), f"{models_root.rstrip('/')}/versions"
    if not table_exists(spark, versions):
        return None
    found = spark.read.schema(VERSIONS).parquet(versions).where(F.col("model") == spec.name)
    return found.agg(F.max_by("path", "saved_at")).first()[0]


def load(models_root: str, spec: ModelSpec) -> PipelineModel:
    return PipelineModel.load(saved_path(models_root, spec))


def train_and_save(rows: DataFrame, spec: ModelSpec, models_root: str,
                   settings: TreeSettings = TreeSettings()) -> tuple[PipelineModel, DataFrame]:
    """Fit, save and summarise one model; returns the model and its summary row."""
    model = fit(rows, spec, settings)
    save(model, models_root, spec, settings)
    return model, summary(model, rows, spec)


def linear_weights(model: PipelineModel, spec: ModelSpec) -> DataFrame:
    """One row per feature with its coefficient, plus ``__INTERCEPT__``."""
    lr = model.stages[-1]
    rows = [(f, float(w)) for f, w in zip(spec.features, lr.coefficients.toArray())]
    rows.append(("__INTERCEPT__", float(lr.intercept)))
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "processed_input string, weight double")
