"""How well a model predicts slots later than all it was trained on."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wattline.ml import models as M

#: Settings that are tried on the training rows, from plain to detailed.
CANDIDATES = (M.TreeSettings(10, 3, 0.3), M.TreeSettings(20, 5, 0.2))


def latest_apart(rows: DataFrame, time_col: str = "timestamp_15min", parts: int = 5) -> tuple[DataFrame, DataFrame]:
    """All rows but the latest ``1 / parts`` of them, rounded down, and those; ``time_col`` must be unique."""
    n = rows.count() // parts
    if not n:
        return rows, rows.limit(0)
    latest = rows.select(F.unix_micros(time_col).alias("t")).orderBy(F.desc("t")).limit(n)
    first = latest.agg(F.min("t")).first()[0]
    later = F.unix_micros(time_col) >= first
    return rows.where(~later), rows.where(later)


def rmse(model, rows: DataFrame, spec: M.ModelSpec) -> float | None:
    """Root mean squared error of the model on ``rows``, None without rows."""
    error = F.col(spec.label).cast("double") - F.col(M.prediction_column(spec))
    return M.predict(model, rows).agg(F.sqrt(F.avg(error * error))).first()[0]


def tuned_settings(train: DataFrame, spec: M.ModelSpec) -> M.TreeSettings:
    """The candidate that, fitted on the earlier training rows, predicts the later ones best."""
    earlier, later = latest_apart(train)
    if later.isEmpty() or earlier.isEmpty():
        return CANDIDATES[0]
    return min(CANDIDATES, key=lambda c: rmse(M.fit(earlier, spec, c), later, spec))


def holdout_score(rows: DataFrame, spec: M.ModelSpec) -> Row:
    """Errors of the model and of the plain mean on the latest fifth of ``rows``.

    Those rows influence neither the model, nor its settings, nor the means that fill missing features.
    """
    train, test = latest_apart(rows)
    n_train, n_test = train.count(), test.count()
    scores = dict(model=spec.name, n_train=n_train, n_test=n_test, mean_rmse=None, model_rmse=None, settings=None)
    if n_train and n_test:
        label = F.col(spec.label).cast("double")
        mean = train.agg(F.avg(label)).first()[0]
        settings = tuned_settings(train, spec)
        scores |= dict(mean_rmse=test.agg(F.sqrt(F.avg((label - mean) * (label - mean)))).first()[0],
                       model_rmse=rmse(M.fit(train, spec, settings), test, spec), settings=str(asdict(settings)))
    return Row(**scores)
