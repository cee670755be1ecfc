"""Exact per-row Shapley contributions of a boosted-tree model against one baseline.

A feature is "absent" when it takes the baseline value (the training mean).  For
one tree and one row, every leaf is reached by a mix of the row's and the
baseline's paths: features where the two disagree at a split are either taken
from the row (set A) or from the baseline (set B).  The leaf then behaves as a
game that pays ``v`` exactly when all of A and none of B are present, whose
Shapley values are ``v * (|A|-1)! |B|! / (|A|+|B|)!`` for members of A and
``-v * |A|! (|B|-1)! / (|A|+|B|)!`` for members of B.  Summing over leaves and
trees gives exact contributions that add up to ``f(x) - f(baseline)``.

The tree walk is vectorised with NumPy over a batch of rows inside
``mapInPandas``; Spark spreads the rows over tasks and averages the results.
The trees themselves are read from the saved model and shipped with the task;
their size is bounded by the tree settings (rounds x 2^(depth+1) nodes), not by data.
"""

from __future__ import annotations

import sys
from math import factorial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.ml.models import ModelSpec

# The per-batch functions below travel to the Python workers by value, so the
# workers need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tree_tables(spark: SparkSession, model_path: str) -> tuple[list[dict], list[float]]:
    """Node arrays of every tree of the saved boosted-tree stage, and the tree weights."""
    model = PipelineModel.load(model_path)
    gbt = model.stages[-1]
    stage_dir = f"{model_path.rstrip('/')}/stages"
    stage_name = f"{len(model.stages) - 1}_{gbt.uid}"
    nodes = spark.read.parquet(f"{stage_dir}/{stage_name}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").toPandas()
    trees = []
    for _, part in nodes.groupby("treeID"):
        part = part.sort_values("id")
        size = int(part["id"].max()) + 1
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size)
        value = np.zeros(size)
        ids = part["id"].to_numpy()
        left[ids] = part["leftChild"].to_numpy()
        right[ids] = part["rightChild"].to_numpy()
        feature[ids] = part["featureIndex"].to_numpy()
        value[ids] = part["prediction"].to_numpy()
        threshold[ids] = [float(t[0]) if t is not None and len(t) else 0.0
                          for t in part["leftCategoriesOrThreshold"]]
        trees.append({"left": left, "right": right, "feature": feature,
                      "threshold": threshold, "value": value})
    return trees, [float(w) for w in gbt.treeWeights]


def _weights(a: np.ndarray, b: np.ndarray, fact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = a + b
    denom = fact[n]
    w_a = np.where(a > 0, fact[np.maximum(a - 1, 0)] * fact[b] / denom, 0.0)
    w_b = np.where(b > 0, fact[a] * fact[np.maximum(b - 1, 0)] / denom, 0.0)
    return w_a, w_b


def shapley_batch(x: np.ndarray, baseline: np.ndarray, trees: list[dict], weights: list[float]) -> np.ndarray:
    """Exact contributions (rows x features) of the tree ensemble against ``baseline``."""
    n_rows, n_features = x.shape
    phi = np.zeros((n_rows, n_features))
    fact = np.array([float(factorial(k)) for k in range(n_features + 2)])
    for tree, tree_weight in zip(trees, weights):
        left, right, feature = tree["left"], tree["right"], tree["feature"]
        threshold, value = tree["threshold"], tree["value"]
        stack = [(0, np.arange(n_rows), np.zeros((n_rows, n_features), dtype=np.int8),
                  np.zeros(n_rows, dtype=np.int64), np.zeros(n_rows, dtype=np.int64))]
        while stack:
            node, rows, state, a, b = stack.pop()
            if len(rows) == 0:
                continue
            if left[node] < 0:
                w_a, w_b = _weights(a, b, fact)
                contrib = tree_weight * value[node] * (
                    (state == 1) * w_a[:, None] - (state == 2) * w_b[:, None])
                np.add.at(phi, rows, contrib)
                continue
            f, t = feature[node], threshold[node]
            x_left = x[rows, f] <= t
            base_left = baseline[f] <= t
            s = state[:, f]
            direction = np.where(s == 2, base_left, x_left)
            split = (s == 0) & (x_left != base_left)
            keep = ~split
            # entries that follow one path unchanged
            parts_left = [(rows[keep & direction], state[keep & direction],
                           a[keep & direction], b[keep & direction])]
            parts_right = [(rows[keep & ~direction], state[keep & ~direction],
                            a[keep & ~direction], b[keep & ~direction])]
            if split.any():
                r, st, aa, bb = rows[split], state[split], a[split], b[split]
                from_x = st.copy()
                from_x[:, f] = 1
                from_base = st.copy()
                from_base[:, f] = 2
                xl = x_left[split]
                # the row's own branch, feature taken from the row
                parts_left.append((r[xl], from_x[xl], aa[xl] + 1, bb[xl]))
                parts_right.append((r[~xl], from_x[~xl], aa[~xl] + 1, bb[~xl]))
                # the baseline's branch, feature taken from the baseline
                if base_left:
                    parts_left.append((r, from_base, aa, bb + 1))
                else:
                    parts_right.append((r, from_base, aa, bb + 1))
            for child, parts in ((left[node], parts_left), (right[node], parts_right)):
                stack.append((child, np.concatenate([p[0] for p in parts]),
                              np.concatenate([p[1] for p in parts]),
                              np.concatenate([p[2] for p in parts]),
                              np.concatenate([p[3] for p in parts])))
    return phi


def contributions(spark: SparkSession, model_path: str, spec: ModelSpec, rows: DataFrame,
                  means: dict[str, float]) -> DataFrame:
    """Per-row contributions ``phi_<feature>`` of every feature, computed in tasks."""
    trees, weights = tree_tables(spark, model_path)
    features = list(spec.features)
    baseline = np.array([means[f] for f in features])
    filled = rows.select(*[F.coalesce(F.col(f).cast("double"), F.lit(means[f])).alias(f"c{i}")
                           for i, f in enumerate(features)])
    schema = ", ".join(f"phi{i} double" for i in range(len(features)))

    def run(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64)
            phi = shapley_batch(x, baseline, trees, weights)
            yield pd.DataFrame(phi, columns=[f"phi{i}" for i in range(len(features))])

    return filled.mapInPandas(run, schema)


def mean_abs_attribution(spark: SparkSession, model_path: str, spec: ModelSpec,
                         rows: DataFrame, means: dict[str, float]) -> DataFrame:
    """One row per feature: mean absolute contribution over ``rows``."""
    phi = contributions(spark, model_path, spec, rows, means)
    features = list(spec.features)
    avgs = phi.agg(*[F.avg(F.abs(F.col(f"phi{i}"))).alias(f"a{i}") for i in range(len(features))])
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"a{i}").alias("attribution"))
                                 for i, f in enumerate(features)]))
    return avgs.select(stacked)
