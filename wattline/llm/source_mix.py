"""Mixes sources to target weights by choosing whole documents.

Each source gets a budget of words.  Its documents are counted by exact length; whole passes over the
source and a share of every length fill most of the budget, and a bounded knapsack over the lengths
left closes the rest, usually to the word.  Which documents of a length are taken follows from a seeded
hash, so reruns agree and no source or length is ever gathered in one task.
"""

from __future__ import annotations

from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.text import n_words, table

#: Documents of one source and length are ranked within so many slices of their hash.
SLICES = 4096


def source_targets(sizes: DataFrame, share: float, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in order of their names, null last, take ``weights`` in turn and divide ``share`` of all
    words.  No target exceeds ``most`` times its source; what lies above goes to the others by weight.
    The level at which that settles follows from sorting the sources by the level that fills them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    full = F.col("cap") / F.col("weight")
    filled = Window.orderBy(full, F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0))
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.lit(share) * F.sum("source_size").over(every) - capped) / free
    return (
        sizes.select("source", "source_size", (most * F.col("source_size")).alias("cap"), turn.cast("double").alias("weight"))
        .withColumn("level", F.when(level <= full, level))
        .withColumn("level", F.coalesce(F.max("level").over(every), F.lit(float("inf"))))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def fill(budget: int, lengths: list[int], copies: list[int]) -> list[int]:
    """How many of each length to take so that their sum comes as near to ``budget`` as it can from below.

    Bounded knapsack over sums: bit ``s`` of ``sums`` says whether ``s`` words can be reached.
    """
    sums, steps, taken = 1, [], [0] * len(lengths)
    mask = (1 << (budget + 1)) - 1
    for i, (length, left) in enumerate(zip(lengths, copies)):
        size = 1
        while left > 0 and length * min(size, left) <= budget and not sums >> budget:
            size = min(size, left)
            steps.append((i, size, sums))
            sums |= (sums << (length * size)) & mask
            left, size = left - size, 2 * size
    at = sums.bit_length() - 1
    for i, size, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[i] += size
            at -= size * lengths[i]
    return taken


def take_lengths(lengths: np.ndarray, copies: np.ndarray, budget: int, seed: int, window: int = 50_000) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words, all lengths in proportion.

    Every length gives its share of documents, rounded at random.  Documents in random order then bring the
    sum to at most ``window`` words under the budget, and the knapsack fills that.  The window holds the longest
    document twice, so the knapsack always has its turn.  If the whole budget lies within it and a gap is left, all
    documents are weighed against each other instead.
    """
    random = np.random.default_rng(seed)
    total = int(lengths @ copies)
    if budget <= 0 or not total:
        return np.zeros_like(copies)
    window = max(window, 2 * int(lengths[copies > 0].max()))
    taken = np.minimum(copies, np.floor(copies * min(1.0, budget / total) + random.random(len(copies))).astype(np.int64))
    order = random.permutation(len(lengths))
    rest = budget - int(lengths @ taken)
    for i in order:
        if rest >= 0:
            break
        back = min(int(taken[i]), -(rest // int(lengths[i])))
        taken[i] -= back
        rest += back * int(lengths[i])
    for i in order:
        if rest <= window:
            break
        more = min(int(copies[i] - taken[i]), (rest - window // 2) // int(lengths[i]))
        taken[i] += max(0, more)
        rest -= max(0, more) * int(lengths[i])
    if rest <= window:
        taken[order] += np.array(fill(rest, lengths[order].tolist(), (copies - taken)[order].tolist()), np.int64)
    if budget <= window and lengths @ taken < min(budget, total):
        best = np.zeros_like(taken)
        best[order] = fill(budget, lengths[order].tolist(), copies[order].tolist())
        taken = best if lengths @ best > lengths @ taken else taken
    return taken


def with_copies(
    rows: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (3, 1, 2), most: int = 2, seed: int = 17
) -> DataFrame:
    """How often the mix takes each row.

    ``rows`` has ``source``, ``size`` in words, a number ``draw`` that orders rows at random but always
    alike, and ``row`` with whatever shall come along.  Returns these with ``source_size``, ``target`` and
    ``copies`` from 0 to ``most``.  Rows without words are never taken.  Equal rows are told apart only
    by their number.
    """
    rows = rows.withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    cells = rows.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))

    def chosen(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        whole, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = min(most, floor(target / whole)) if whole else 0
        worded = group["size"].to_numpy() > 0
        budget = round(target - passes * whole) if passes < most else 0
        take = np.zeros(len(group), np.int64)
        take[worded] = take_lengths(group["size"].to_numpy()[worded], group["n"].to_numpy()[worded], budget, seed)
        return group.assign(passes=passes * worded, take=take)[["source", "size", "source_size", "target", "passes", "take"]]

    targets = source_targets(sizes, share, weights, most)
    plan = (
        lengths.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .groupBy("source")
        .applyInPandas(chosen, "source string, size long, source_size long, target double, passes long, take long")
        .select(F.col("source").alias("s"), F.col("size").alias("l"), "source_size", "target", "passes", "take")
    )
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")))
        .select("s", "l", F.col("slice").alias("c"), "earlier", "source_size", "target", "passes", "take")
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw"))
    return (
        rows.join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("l")) & (F.col("slice") == F.col("c")))
        .withColumn("copies", (F.col("passes") + (F.col("earlier") + place <= F.col("take")).cast("int")).cast("int"))
        .select("row", "source", "size", "source_size", "target", "copies")
    )


def _rows(docs: DataFrame, row: Column, seed: int) -> DataFrame:
    return docs.select(row.alias("row"), "source", n_words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it, all columns as they were."""
    mixed = with_copies(_rows(docs, F.struct("*"), seed), seed=seed)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    mixed = with_copies(_rows(table(spark, folder, "documents"), F.struct("doc_id"), 17))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
