"""Exact search for the vectors with the highest inner products, by MaxScore.

A vector's components are its terms: component ``d`` of a query finds the vectors that are not zero there
with the same sign.  The best such product bounds what a term can add.  Terms whose bounds together stay
under the k-th best score so far are non-essential: a vector found by them alone can't compete.  The
others are added up for many queries at once, the best of these sums raise the k-th best score, the non-essential
terms are probed, strongest first, while a vector can still compete, and what remains is scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.text import table

HITS = "query_id long, vec_id long, score long"
#: Queries whose sums over a shard are held at once.
TOGETHER = 64


class Shard:
    """Vectors of one shard, by term: ``terms[d]`` holds component d of each, ``most[sign][d]`` its greatest size with that
    sign, and ``heads[sign][d]`` the places of the vectors with the most of it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seeds: int = 64):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.terms = np.ascontiguousarray(self.vectors.T, np.float64)
        self.most = np.stack([self.terms.max(1), -self.terms.min(1)]).clip(0)
        last = min(seeds, len(ids)) - 1
        self.heads = np.stack([np.argpartition(x, last)[:, :seeds] for x in (-self.terms, self.terms)])

    def kth_best(self, places: np.ndarray, query_id: int, query: np.ndarray, k: int) -> float:
        """The k-th best score among some of the vectors, the query's own left out."""
        scores = self.vectors[places[self.ids[places] != query_id]] @ query
        return float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and scores of the k best vectors other than its own; equal scores go to smaller ids.

        One matrix product adds up the essential terms of all the queries.
        """
        parts, sign = queries.astype(np.float64), (queries < 0).astype(int)
        bounds = np.abs(parts) * self.most[sign, np.arange(queries.shape[1])]
        order = np.argsort(bounds, axis=1, kind="stable")
        upto = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
        rounding = 1e-12 * (np.abs(parts) @ self.most.max(0))
        # The vectors with the most of the strongest term give a first k-th best score.
        rows, top = np.arange(len(queries)), order[:, -1]
        floors = [self.kth_best(*x, k) for x in zip(self.heads[sign[rows, top], top], query_ids, queries)]
        weak = [int(np.searchsorted(u, floor, side="left")) for u, floor in zip(upto, floors)]
        essential = parts.copy()
        for row, terms, n in zip(essential, order, weak):
            row[terms[:n]] = 0
        for i, sums in enumerate(essential @ self.terms):
            leaders = np.argpartition(-sums, min(4 * k, len(sums)) - 1)[: 4 * k]
            floor = max(floors[i], self.kth_best(leaders, query_ids[i], queries[i], k)) - rounding[i]
            rest = upto[i, weak[i] - 1] if weak[i] else 0.0
            alive = np.flatnonzero(sums >= floor - rest)
            alive = alive[self.ids[alive] != query_ids[i]]
            sums = sums[alive]
            for at in range(weak[i] - 1, -1, -1):
                if len(alive) <= 4 * k:
                    break
                d = order[i, at]
                sums = sums + parts[i, d] * self.terms[d, alive]
                fit = sums + (upto[i, at - 1] if at else 0.0) >= floor
                alive, sums = alive[fit], sums[fit]
            scores = self.vectors[alive] @ queries[i]
            best = np.argsort(-scores, kind="stable")[:k]
            yield self.ids[alive[best]], scores[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The k best partners of each query among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.  Vectors may differ in length;
    missing components count as zero.  Rows without an id or a vector, or with a null component, take no part.
    Every block of queries meets every shard once; a shard keeps k rows a query, which a
    window then merges.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    n, n_queries = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // query_rows))
    part = lambda salt, parts: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = vectors.select("vec_id", "vector", part(1, shards).alias("shard"), each(blocks).alias("block"))
    queries = vectors.where(is_query).select("vec_id", "vector", part(2, blocks).alias("block"), each(shards).alias("shard"))

    def hits(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(held):
            width = max(1, asked["vector"].map(len).max(), held["vector"].map(len).max())
            shard = Shard(held["vec_id"].to_numpy(), _matrix(held["vector"], width))
            query_ids, queries = asked["vec_id"].to_numpy(), _matrix(asked["vector"], width)
            for at in range(0, len(asked), TOGETHER):
                some = query_ids[at : at + TOGETHER]
                found = shard.search(some, queries[at : at + TOGETHER], k)
                parts += [np.stack((np.full(len(ids), q), ids, scores), 1) for q, (ids, scores) in zip(some, found)]
        return pd.DataFrame(np.concatenate(parts) if parts else np.zeros((0, 3), np.int64), columns=["query_id", "vec_id", "score"])

    key = ("shard", "block")
    met = queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(hits, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector holds a null, a NaN or an infinity."""
    odd = F.exists(vector, lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
