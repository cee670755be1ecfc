"""Passages in which the same words come round and round, such as a sentence pasted thirty times.

A run is a stretch of at least 24 words with a smallest period that fits into it three times or more, and that
no neighbouring word extends.  Words that occur fewer than three times within a segment of a text can't lie in any
run there, so they split it, again and again until nothing changes.  Most texts are gone by then.  What is left is
compared with itself at every lag: directly for short lags, and from lag 8 on only where a block of words comes
again at that distance, which keeps the work near the number of words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.fingerprints import BASE, BATCH_BYTES, scramble
from wattline.llm.text import utf8

MIN_WORDS, MIN_REPEATS = 24, 3
#: Lags below this are compared word by word.
SHORT_LAGS = MIN_WORDS // MIN_REPEATS


def dense_segments(codes: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and the number of the segment that each one belongs to.

    ``codes`` numbers the words; ``segment`` never falls and tells texts apart.
    """
    at, n_codes = np.arange(len(codes)), int(codes.max(initial=0)) + 1
    while True:
        enough = np.bincount(segment, minlength=1)[segment] >= MIN_WORDS
        at, segment = at[enough], segment[enough]
        _, word, n = np.unique(segment * n_codes + codes[at], return_inverse=True, return_counts=True)
        often = n[word] >= MIN_REPEATS
        at, segment = at[often], segment[often]
        begins = np.ones(len(at), bool)
        begins[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(begins) - 1
        if often.all():
            return at, segment


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The widest stretch around ``at`` that keeps the period ``lag``."""
    start = end = at
    step = 64
    while start > 0:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start, step = low, 2 * step
    step, last = 64, len(words) - lag
    while end < last:
        high = min(last, end + step)
        other = np.flatnonzero(words[end:high] != words[end + lag : high + lag])
        if len(other):
            end += int(other[0])
            break
        end, step = high, 2 * step
    return start, end + lag


def lag_scan(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run in ``words``, of which none is longer than ``longest``.

    A stretch with a period that is no multiple of a smaller one is found at that lag only.  The others lie
    inside a run with a smaller period that is known by then, and are passed over.
    """
    runs = [np.zeros((0, 3), np.int64)]
    reach = np.zeros(len(words) + 1, np.int64)  # how far the known runs get that begin at or before a place

    def keep(start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> None:
        fits = (end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * lag)) & (reach[start] < end)
        runs.append(np.stack([start, end, lag], axis=1)[fits])
        if fits.any():
            np.maximum.at(reach, start[fits], end[fits])
            np.maximum.accumulate(reach, out=reach)

    for lag in range(1, min(SHORT_LAGS, longest // MIN_REPEATS + 1)):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edge = np.flatnonzero(same[1:] != same[:-1])
        keep(edge[::2], edge[1::2] + lag, np.full(len(edge) // 2, lag))

    block, key = 1, scramble(words.astype(np.uint64) + np.uint64(BASE))
    while MIN_REPEATS * block <= longest:
        if block >= SHORT_LAGS:
            # A run of a period from ``block`` to twice that holds a whole block that begins at a multiple of its
            # length and comes again one period later, so somewhere in the next row or the one after its start.
            table = np.concatenate([key, np.zeros(-len(key) % block, np.uint64)]).reshape(-1, block)
            row, shift = np.nonzero(table[1:] == table[:-1, :1])
            at, lag = row * block, block + shift
            new = reach[at] < np.minimum(at + lag + block, len(words))
            found, seen = [], (0, 0)
            for q, a in sorted(zip(lag[new].tolist(), at[new].tolist())):
                if q != seen[0] or a >= seen[1]:
                    start, end = _stretch(words, a, q)
                    found.append((start, end, q))
                    seen = (q, end - q)
            if found:
                keep(*np.unique(np.array(found, np.int64), axis=0).T)
        key = scramble(key[:-block] * np.uint64(0xD6E8FEB86659FD93) + key[block:])
        block *= 2
    return np.concatenate(runs)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words its runs as rows of start, length and period, in that order."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = np.fromiter((numbers[w] for words in texts for w in words), np.int64, int(sizes.sum()))
    first = np.cumsum(sizes) - sizes
    at, segment = dense_segments(codes, np.repeat(np.arange(len(texts)), sizes))
    if not len(at):
        return [np.zeros((0, 3), np.int64)] * len(texts)
    # Segments stand in one row, each followed by a number of its own that equals nothing.
    place = np.arange(len(at)) + segment
    row = -1 - np.arange(place[-1] + 2)
    row[place] = codes[at]
    start, end, period = lag_scan(row, int(np.bincount(segment).max())).T
    origin = np.zeros(len(row), np.int64)
    origin[place] = at
    text = np.searchsorted(first, origin[start], side="right") - 1
    found = np.stack([origin[start] - first[text], end - start, period], axis=1)
    order = np.lexsort((period, found[:, 0], text))
    return np.split(found[order], np.searchsorted(text[order], np.arange(1, len(texts))))


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that follow the first period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words)


def scanned(texts: list[str | None]) -> pd.DataFrame:
    """Runs and collapsed text of each text; so many at a time that memory stays bounded."""
    runs, collapsed, at = [], [], 0
    data = [utf8(t) for t in texts]
    while at < len(data):
        words, size = [], 0
        while at < len(data) and (not words or size + len(data[at]) <= BATCH_BYTES):
            size += len(data[at])
            words.append(data[at].split())
            at += 1
        found = find_runs(words)
        runs += found
        collapsed += [collapse(w, r).decode("utf-8", "replace") for w, r in zip(words, found)]
    starts, lengths, periods = ([r[:, i] for r in runs] for i in range(3))
    return pd.DataFrame({"start": starts, "length": lengths, "period": periods, "collapsed": collapsed})


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``collapsed``, row by row.

    ``collapsed`` is the text's words joined by one blank, each run cut down to its first period.  Null and empty
    texts have no runs and collapse to an empty text.  Repeated rows stay; other columns are left out.
    """
    schema = "start array<long>, length array<long>, period array<long>, collapsed string"
    scan = F.pandas_udf(lambda text: scanned(text.tolist()), schema)
    found = docs.select("doc_id", scan("text").alias("found"))
    runs = F.arrays_zip(*[F.col(f"found.{name}").alias(name) for name in ("start", "length", "period")])
    return found.select("doc_id", runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and hashes of all runs and of what is left.

    Runs are ranked by length over period, exactly; then the first and the shorter period wins.
    """
    def order(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(F.nullif(F.signum(more), F.lit(0.0)), F.signum(a["start"] - b["start"]), F.lit(0.0)).cast("int")

    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = F.try_element_at(F.array_sort("runs", order), F.lit(1))
    return (
        with_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
