"""Near-duplicate documents by one-permutation hashing.

One hash of each five-word shingle serves all bins of a signature; empty bins borrow from filled ones
by a fixed random choice (optimal densification).  Documents that agree in all bins of a band share a
bucket.  A bucket offers only a star of candidates, each member with one centre, so that pairs grow with the
members and not with their square.  Candidates are confirmed on their full shingle sets.  Buckets
whose members are still apart get another centre, until that finds no further link.  The links that are then
still missing between members of a bucket are found by an exact join on their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.components import components
from wattline.llm.fingerprints import Stretches, joined, scramble
from wattline.llm.text import table, utf8
from wattline.session import materialize

WORDS, BANDS, ROWS = 5, 32, 4
#: So many texts are cut into shingles at a time.
TEXTS = 250
BINS = BANDS * ROWS
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: For each try, the bin that an empty bin borrows from.
BORROWED = (scramble(np.arange(64 * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and fingerprint of each distinct shingle, in that order."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    done = 0
    for data, starts, lengths in joined([utf8(t).translate(LOWER) for t in texts]):
        apart = np.concatenate([[True], SPACE[np.frombuffer(data, np.uint8)], [True]])
        edge = np.flatnonzero(apart[1:] != apart[:-1])
        words = Stretches(data).of(edge[::2], edge[1::2])
        owner = np.searchsorted(starts, edge[::2], side="right") - 1
        n = np.bincount(owner, minlength=len(lengths))
        first = np.cumsum(n) - n
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            runs = (runs + words[k : k + len(runs)]) * np.uint64(0xD6E8FEB86659FD93)
        whole = owner[: len(runs)] == owner[len(owner) - len(runs) :]
        few = np.flatnonzero((n > 0) & (n < WORDS))
        short = np.zeros(len(few), np.uint64)
        for k in range(WORDS - 1):
            there = n[few] > k
            short[there] = (short[there] + words[first[few[there]] + k]) * np.uint64(0xA0761D6478BD642F)
        doc = np.concatenate([owner[: len(runs)][whole], few])
        value = scramble(np.concatenate([runs[whole], short]))
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        parts.append((doc[new] + done, value[new]))
        done += len(lengths)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def signatures(doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
    """Smallest shingle of each bin by text; every bin is filled for texts that have a shingle."""
    spot = doc * BINS + (value >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], spot[1:] != spot[:-1]])) if len(spot) else np.zeros(0, np.int64)
    bins, filled = np.zeros(n_docs * BINS, np.uint64), np.zeros(n_docs * BINS, bool)
    bins[spot[first]], filled[spot[first]] = value[first], True
    bins, filled = bins.reshape(-1, BINS), filled.reshape(-1, BINS)
    own, sources = filled.copy(), [*BORROWED, *((np.arange(BINS) + k) % BINS for k in range(1, BINS))]
    for source in sources:
        rows = np.flatnonzero(~filled.all(1) & own.any(1))
        if not len(rows):
            break
        fits = ~filled[rows] & own[rows][:, source]
        bins[rows] = np.where(fits, bins[rows][:, source], bins[rows])
        filled[rows] |= fits
    return bins


def _slices(*columns: list) -> Iterator[list[list]]:
    """The same rows of all columns, a few at a time, since the shingles of many texts take far more room than the texts."""
    for at in range(0, len(columns[0]), TEXTS):
        yield [c[at : at + TEXTS] for c in columns]


def signed(texts: list[str | None]) -> pd.DataFrame:
    """Set size, two fingerprints of the whole set, and one key for each band."""
    parts = [_signed(part) for part, in _slices(texts)]
    return pd.concat(parts, ignore_index=True) if parts else _signed([])


def _signed(texts: list[str | None]) -> pd.DataFrame:
    doc, value = shingles(texts)
    n = np.bincount(doc, minlength=len(texts))
    total, other = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
    if len(doc):
        starts = (np.cumsum(n) - n)[n > 0]
        total[n > 0] = np.add.reduceat(value, starts)
        other[n > 0] = np.add.reduceat(scramble(value + np.uint64(1)), starts)
    bins = signatures(doc, value, len(texts)).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2])
    for k in range(ROWS):
        keys = scramble(keys + bins[:, :, k])
    return pd.DataFrame({"n_shingles": n, "sum_a": total.view(np.int64), "sum_b": other.view(np.int64), "bands": list(keys.view(np.int64))})


def similar(left: list[str | None], right: list[str | None], percent: int) -> np.ndarray:
    """Whether the pairs' shingle sets share at least ``percent`` of their union."""
    return np.concatenate([np.zeros(0, bool), *[_similar(a, b, percent) for a, b in _slices(left, right)]])


def _similar(left: list[str | None], right: list[str | None], percent: int) -> np.ndarray:
    (a, x), (b, y) = shingles(left), shingles(right)
    pair, value = np.concatenate([a, b]), np.concatenate([x, y])
    order = np.lexsort((value, pair))
    pair, value = pair[order], value[order]
    both = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (value[1:] == value[:-1])], minlength=len(left))
    union = np.bincount(pair, minlength=len(left)) - both
    return (union > 0) & (100 * both >= percent * union)


def _listed(texts: list[str | None]) -> list[np.ndarray]:
    found = []
    for part, in _slices(texts):
        doc, value = shingles(part)
        found += np.split(value.view(np.int64), np.cumsum(np.bincount(doc, minlength=len(part)))[:-1])
    return found


def pairs_apart(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of nodes in different components that may share ``percent`` of their union.

    ``rows`` has ``node``, ``component`` and ``text``.  Only shingles found in several components count.  With those of
    each text in one common order, the rarest first, two texts have no more in common than either has left from the
    first shingle they share.  Where that is too few for both sizes, the pair is left out.
    """
    listed = F.pandas_udf(lambda text: pd.Series(_listed(text.tolist())), "array<long>")
    each = materialize(rows.select("node", "component", listed("text").alias("all")))
    each = each.select("node", "component", F.size("all").alias("n"), F.explode("all").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("found"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = shared.where("low < high").select(F.col("shingle").alias("s"), "found")
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("found"), F.desc("shingle")))
    ranked = each.join(shared, F.col("shingle") == F.col("s")).select("node", "component", "n", "shingle", left.alias("left"))
    ranked = materialize(ranked.where(100 * F.col("left") >= percent * F.col("n")))
    a, b = ranked.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).alias("a"), ranked.alias("b")
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n") + F.col("b.n"))
    fits = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & (F.col("a.n") <= F.col("b.n"))
    return a.join(b, fits & enough).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked if their sets of lower-cased five-word shingles share at least ``percent`` of
    their union; shorter texts are one shingle.  Texts without words have no links.  Rows without an id
    take no part and have no component.  Rows that share an id are one document; where their texts differ,
    one of them is compared.
    """
    schema = "n_shingles long, sum_a long, sum_b long, bands array<long>"
    sign = F.pandas_udf(lambda text: signed(text.tolist()), schema)
    texts = docs.select("doc_id", "text")
    sets = materialize(texts.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"))
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = known.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = classes.select("node", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(F.col("key").alias("k"), "n")
    members = materialize(buckets.join(shared, F.col("key") == F.col("k")).select("key", "node", "n"))

    # The member found most often in large buckets is the nearest to what its group has in common.
    weights = materialize(members.groupBy("node").agg(F.sum("n").cast("double").alias("weight")))
    members = members.drop("n")
    wanted = weights.select(F.col("node").alias("doc"))
    held = materialize(texts.join(wanted, F.col("doc_id") == F.col("doc")).groupBy("doc").agg(F.min("text").alias("text")))
    close = F.pandas_udf(lambda a, b: pd.Series(similar(a.tolist(), b.tolist(), percent)), "boolean")
    left, right = (held.select(F.col("doc").alias(i), F.col("text").alias(t)) for i, t in (("a", "text_a"), ("b", "text_b")))

    def check(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.join(left, "a").join(right, "b").select("a", "b", close("text_a", "text_b").alias("linked")))

    def labelled(compared: DataFrame) -> DataFrame:
        found = components(compared.where("linked").select("a", "b"))
        return materialize(weights.join(found, "node", "left").select("node", "weight", F.coalesce("component", "node").alias("component")))

    compared = None
    label = weights.withColumn("component", F.col("node"))
    turn, new = 0, True
    while new:
        chance = (F.pmod(F.xxhash64("node", "key", F.lit(turn)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
        draw = -F.log(chance) / F.col("weight") ** 2 if turn else -F.col("weight")
        placed = members.join(label, "node").withColumn("draw", draw)
        stars = (
            placed.groupBy("key")
            .agg(F.min(F.struct("draw", "node", "component")).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high")
            .select(F.col("key").alias("k"), F.col("centre.node").alias("centre"), F.col("centre.component").alias("own"))
        )
        pairs = placed.join(stars, F.col("key") == F.col("k")).where("component <> own").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti")
        checked = check(pairs)
        new = checked.where("linked").count() > 0
        compared = checked if compared is None else materialize(compared.unionByName(checked))
        if new:
            label = labelled(compared)
        turn += 1

    placed = members.join(label, "node")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select(F.col("key").alias("k"))
    apart = placed.join(mixed, F.col("key") == F.col("k"), "left_semi").select("node", "component").distinct()
    checked = check(pairs_apart(apart.join(held, F.col("node") == F.col("doc")).select("node", "component", "text"), percent))
    if checked.where("linked").count():
        label = labelled(compared.unionByName(checked))
    named = classes.select(*same, "node").join(label, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return sets.join(named, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of ones that stay; of each group the one with the smallest id stays.

    Rows with the same id and text are one document and stay once.  Rows that share only their id are compared
    like any others, and so are rows without an id, which stay only if their group has no id.  All columns stay.
    """
    key = F.xxhash64("doc_id", "text")
    groups = duplicate_components(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(key.alias("k"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key")).alias("rank")).distinct()
    first = ids.join(groups.distinct(), F.col("k") == F.col("key")).groupBy("component_id").agg(F.min("rank").alias("rank"))
    once = docs.select(key.alias("key"), F.struct("*").alias("row"), F.xxhash64("*").alias("mark")).groupBy("key").agg(F.min_by("row", "mark").alias("row"))
    return once.join(first.select(F.col("rank.key").alias("k")), F.col("key") == F.col("k"), "left_semi").select("row.*")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shingles, its group of near copies, and whether it is the one to keep."""
    found = duplicate_components(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
