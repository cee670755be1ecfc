import numpy as np
from pyspark.sql import functions as F

from wattline.functions.numbers import weighted_index
from wattline.ml import attribution, holdout
from wattline.ml import models as M
from wattline.plans.marts import SOLAR_INDEX_WEIGHTS
from wattline.plans.models import solar_importance, wind_importance


def test_linear_model_recovers_planted_weights(spark, tmp_path):
    spec = M.ModelSpec("planted", "y", ("x", "z"), "linear")
    rng = np.random.default_rng(3)
    data = [(float(x), float(z), float(3 * x + 2 * z + 10)) for x, z in rng.uniform(0, 100, (200, 2))]
    rows = spark.createDataFrame(data, "x double, z double, y double")
    model, report = M.train_and_save(rows, spec, str(tmp_path))
    weights = {r["processed_input"]: r["weight"] for r in M.linear_weights(model, spec).collect()}
    assert abs(weights["x"] - 3) < 1e-6 and abs(weights["z"] - 2) < 1e-6
    assert abs(weights["__INTERCEPT__"] - 10) < 1e-5
    assert report.first()["train_rmse"] < 1e-5


def test_solar_importance_keeps_signs(spark):
    weights = spark.createDataFrame([("a", 3.0), ("b", -1.0), ("__INTERCEPT__", 10.0)],
                                    "processed_input string, weight double")
    got = [(r[0], r[1]) for r in solar_importance(weights).collect()]
    assert got == [("a", 150.0), ("b", -50.0)]


def test_tree_contributions_are_exact(spark, tmp_path):
    spec = M.ModelSpec("trees", "y", ("f0", "f1", "f2"), "trees")
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, (300, 3))
    y = 4 * x[:, 0] + np.where(x[:, 1] > 5, 10.0, 0.0)
    rows = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                                 "f0 double, f1 double, f2 double, y double")
    model, _ = M.train_and_save(rows, spec, str(tmp_path), M.TreeSettings(max_iter=5, max_depth=3))
    means = M.feature_means(rows, spec.features)
    phi = attribution.contributions(spark, M.saved_path(str(tmp_path), spec), spec, rows, means).toPandas()
    scored = M.predict(model, rows).select("predicted_y").toPandas()["predicted_y"].to_numpy()
    base_row = spark.createDataFrame([tuple(means[f] for f in spec.features) + (0.0,)],
                                     "f0 double, f1 double, f2 double, y double")
    base = M.predict(model, base_row).first()["predicted_y"]
    assert np.allclose(phi.sum(axis=1).to_numpy(), scored - base, atol=1e-6)
    # f2 carries no signal and the label's strongest driver ranks first
    scores = attribution.mean_abs_attribution(spark, M.saved_path(str(tmp_path), spec), spec, rows, means)
    ranked = [r["feature"] for r in scores.orderBy(F.desc("attribution")).collect()]
    assert ranked[0] == "f0"


def test_wind_regions(spark):
    scores = spark.createDataFrame([("speed_hamburg", 1.0), ("speed_berlin", 3.0), ("x", 0.0)],
                                   "feature string, attribution double")
    got = {r[0]: r[1] for r in wind_importance(scores).collect()}
    assert got == {"4 | Berlin Region": 75.0, "1 | Hamburg Region": 25.0, "7 | Unknown/Other": 0.0}


def test_a_new_version_replaces_the_current_model(spark, tmp_path):
    spec = M.ModelSpec("planted", "y", ("x",), "linear")
    assert M.saved_path(str(tmp_path), spec) is None
    for slope in (2.0, 5.0):
        rows = spark.createDataFrame([(float(x), slope * x) for x in range(20)], "x double, y double")
        M.train_and_save(rows, spec, str(tmp_path))
        one = spark.createDataFrame([(3.0,)], "x double")
        assert abs(M.predict(M.load(str(tmp_path), spec), one).first()["predicted_y"] - 3 * slope) < 1e-6


def test_holdout_uses_the_latest_fifth(spark):
    rows = spark.sql("SELECT timestamp_seconds(900 * id) AS timestamp_15min, CAST(id % 7 AS double) AS x, "
                     "CAST(3 * (id % 7) AS double) AS y FROM range(104)")
    score = holdout.holdout_score(rows, M.ModelSpec("planted", "y", ("x",), "trees"))
    assert (score.n_train, score.n_test) == (84, 20) and score.model_rmse < 0.3 * score.mean_rmse


def test_weather_report_values(spark):
    """Radiation of 100 everywhere gives the sum of the city weights; a missing one counts as 0."""
    wide = spark.createDataFrame([(100.0, None), (100.0, 100.0)], "a double, kiel double")
    columns = {c: F.col("kiel" if c.endswith("kiel") else "a").cast("decimal(10,1)") for c, _ in SOLAR_INDEX_WEIGHTS}
    index = wide.select(*[v.alias(c) for c, v in columns.items()]).select(weighted_index(dict(SOLAR_INDEX_WEIGHTS)).alias("v"))
    kiel = sum(float(w) for c, w in SOLAR_INDEX_WEIGHTS if c.endswith("kiel"))
    assert [round(float(r["v"]), 3) for r in index.collect()] == [round(97 - 100 * kiel, 3), 97.0]
