"""Removes long byte strings that occur more than once in a collection, by sorting suffixes.

Sorting every suffix of a large collection would move each byte some hundred times.  Two facts leave few
suffixes to sort.  First, a string of ``SPAN`` bytes has one anchor, the stretch of ``TOKEN`` bytes
within it that has the smallest fingerprint, and equal strings have equal anchors: only suffixes whose anchor
occurs again matter.  Second, neighbouring suffixes with the same anchor form a run, and runs
that are equal as a whole repeat as a whole.  What is left are the edges of repeated passages.  These suffixes go to
buckets by ranges of their leading token, the anchor, whose splitters Spark samples.  Each bucket
sorts its suffixes token by token and compares neighbours; equal suffixes always share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.fingerprints import Stretches, joined, scramble
from wattline.llm.text import table, utf8
from wattline.session import materialize

SPAN, TOKEN = 200, 50
#: So many anchors can a string have, and so many strings a run.
WIDTH = SPAN - TOKEN + 1
#: Suffixes of an anchor with more runs than this are dealt to several buckets by their fingerprints.
BUCKET_RUNS = 20_000
#: Texts are searched for anchors in batches of about this many bytes, each of which takes some 150 bytes of memory meanwhile.
RUN_BYTES = 1 << 19
#: Runs whose strings are sorted at a time, about 20 KB of memory each, if no single anchor has more.
HELD_RUNS = 4_000
#: So many texts are cut into runs at a time, since the runs take more room than the texts.
TEXTS = 500


def runs_of(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch: its first text's number, then text number, first string, anchor, whole-run fingerprint, and count."""
    done = 0
    for data, starts, lengths in joined(texts, most=RUN_BYTES):
        n = np.maximum(lengths - SPAN + 1, 0)
        if n.sum():
            prints = Stretches(data)
            every = np.arange(len(data) - TOKEN + 1)
            token = prints.of(slice(0, len(every)), slice(TOKEN, None))
            # The smallest fingerprint wins, the leftmost one if several are equal.
            place_bits = np.uint64(int(len(every)).bit_length())
            ranked = (token >> place_bits << place_bits) | every.astype(np.uint64)
            blocks = np.concatenate([ranked, np.full(-len(ranked) % WIDTH, ~np.uint64(0))]).reshape(-1, WIDTH)
            ahead = np.minimum.accumulate(blocks, 1).ravel()
            behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
            owner = np.repeat(np.arange(len(lengths)), n)
            first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + starts[owner]
            anchor = (np.minimum(behind[first], ahead[first + WIDTH - 1]) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
            head = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
            count = np.diff(np.append(head, len(anchor)))
            whole = prints.of(first[head], first[head] + count + SPAN - 1)
            whole = scramble(whole + count.astype(np.uint64))
            yield owner[head] + done, first[head] - starts[owner[head]], token[anchor[head]].view(np.int64), whole.view(np.int64), count
        done += len(lengths)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            some = batch.iloc[at : at + TEXTS]
            ids = some["text_id"].to_numpy()
            for owner, start, anchor, whole, count in runs_of([utf8(t) for t in some["text"]]):
                yield pd.DataFrame({"text_id": ids[owner], "place": start << 8 | count, "anchor": anchor, "whole": whole})


def repeated_suffixes(text: bytes, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree with another one of their group in ``SPAN`` bytes.

    A multikey quicksort by tokens: suffixes are sorted by one token, and only those that still have an equal go
    on to the next.
    """
    prints = Stretches(text)
    left, group = np.arange(len(starts)), group.astype(np.int64)
    for k in range(0, SPAN, TOKEN):
        token = prints.of(starts[left] + k, starts[left] + k + TOKEN)
        order = np.lexsort((token, group))
        left, token, group = left[order], token[order], group[order]
        new = np.concatenate([[True], (token[1:] != token[:-1]) | (group[1:] != group[:-1])])[: len(left)]
        group = np.cumsum(new)
        paired = np.bincount(group, minlength=1)[group] > 1
        left, group = left[paired], group[paired]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def _sorted_bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Takes runs in order of their anchors and returns the places whose strings occur again."""

    def settled(runs: pd.DataFrame) -> pd.DataFrame:
        pieces, lengths = runs["piece"].tolist(), runs["piece"].map(len).to_numpy()
        text, at = b"".join(pieces), np.cumsum(lengths) - lengths
        n = lengths - SPAN + 1
        run = np.repeat(np.arange(len(runs)), n)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        keys = runs["anchor"].to_numpy()
        group = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]) | (runs["part"].to_numpy()[1:] != runs["part"].to_numpy()[:-1])]))[run]
        start = at[run] + inner
        parts = runs["parts"].to_numpy()
        if (parts > 1).any():
            own = Stretches(text).of(start, start + SPAN) % parts[run].astype(np.uint64) == runs["part"].to_numpy()[run].astype(np.uint64)
            run, inner, start, group = run[own], inner[own], start[own], group[own]
        found = repeated_suffixes(text, start, group)
        run, inner = run[found], inner[found]
        head = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (inner[1:] != inner[:-1] + 1)])[: len(run)])
        count = np.diff(np.append(head, len(run)))
        first = runs["start"].to_numpy()[run[head]] + inner[head]
        return pd.DataFrame({"text_id": runs["text_id"].to_numpy()[run[head]], "place": first << 8 | count})

    def key(runs: pd.DataFrame, at: int) -> tuple[int, int]:
        return runs["anchor"].iat[at], runs["part"].iat[at]

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        for at in range(0, len(batch), HELD_RUNS):
            waiting.append(batch.iloc[at : at + HELD_RUNS])
            last = key(waiting[-1], -1)
            if sum(map(len, waiting)) < HELD_RUNS or key(waiting[0], 0) == last:
                continue
            runs = pd.concat(waiting, ignore_index=True)
            open_ = ((runs["anchor"] == last[0]) & (runs["part"] == last[1])).to_numpy()
            waiting = [runs[open_]]
            yield settled(runs[~open_].reset_index(drop=True))
    if waiting:
        yield settled(pd.concat(waiting, ignore_index=True))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts the bytes of the given runs out of their texts."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            some = batch.iloc[at : at + TEXTS]
            rows = [
                (i, place >> 8, anchor, n, raw[place >> 8 : (place >> 8) + (place & 255) + SPAN - 1])
                for i, text, places, anchors, parts in zip(*(some[c] for c in ("text_id", "text", "place", "anchor", "parts")))
                for raw in [utf8(text)]
                for place, anchor, n in zip(places.tolist(), anchors.tolist(), parts.tolist())
            ]
            yield pd.DataFrame(rows, columns=["text_id", "start", "anchor", "parts", "piece"])


def repeated_places(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``places``: first byte and number of consecutive strings of ``SPAN`` bytes that occur again.

    ``texts`` has ``text_id`` and ``text``.  A place is one number, ``first << 8 | count``.
    """
    runs = materialize(texts.where(F.octet_length("text") >= SPAN).mapInPandas(_runs, "text_id long, place long, anchor long, whole long"))
    again = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    again = again.select(F.col("anchor").alias("a"), (F.col("low") == F.col("high")).alias("alike"))
    met = materialize(runs.join(again, F.col("anchor") == F.col("a")).select("text_id", "place", "anchor", "whole", "alike"))
    mixed = met.where("NOT alike")
    counts = mixed.groupBy("anchor", "whole").agg(F.count("*").alias("n"))
    crowds = counts.groupBy("anchor").agg(F.ceil(F.count("*") / BUCKET_RUNS).cast("int").alias("parts"))
    # Of runs that are equal as a whole, one stands for all when single strings are compared.
    equal = mixed.join(counts.where("n > 1").select(F.col("anchor").alias("a"), F.col("whole").alias("w")), (F.col("anchor") == F.col("a")) & (F.col("whole") == F.col("w")))
    single = mixed.join(counts.where("n > 1"), ["anchor", "whole"], "left_anti")
    chosen = equal.groupBy("anchor", "whole").agg(F.min(F.struct("text_id", "place")).alias("r")).select("r.text_id", "r.place", "anchor")
    edges = single.select("text_id", "place", "anchor").unionByName(chosen).join(crowds, "anchor")
    listed = edges.groupBy("text_id").agg(F.collect_list(F.struct("place", "anchor", "parts")).alias("runs"))
    pieces = texts.join(listed, "text_id").select("text_id", "text", "runs.place", "runs.anchor", "runs.parts").mapInPandas(
        _pieces, "text_id long, start long, anchor long, parts int, piece binary"
    )
    dealt = pieces.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        dealt.repartitionByRange(buckets, "anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInPandas(_sorted_bucket, "text_id long, place long")
    )
    places = met.where("alike").select("text_id", "place").unionByName(equal.select("text_id", "place")).unionByName(found)
    return places.groupBy("text_id").agg(F.collect_list("place").alias("places"))


def covered(places: np.ndarray, size: int) -> np.ndarray:
    """First and last (exclusive) byte of each stretch that the strings at ``places`` cover."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, places >> 8, 1)
    np.add.at(edge, (places >> 8) + (places & 255) + SPAN - 1, -1)
    inside = np.concatenate([[False], np.cumsum(edge)[:size] > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def _kept(text: str | None, places: np.ndarray | None) -> tuple[bytes, np.ndarray]:
    raw = utf8(text)
    spans = covered(np.asarray(places, np.int64), len(raw)) if places is not None else np.zeros((0, 2), np.int64)
    edges = [0, *spans.ravel().tolist(), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def _with_places(docs: DataFrame) -> DataFrame:
    """Each row as ``row`` with its ``text`` and ``places``; equal ids with equal texts share a number, and places.

    The number is a fingerprint of id and text, so it needs no order and stays the same when a task runs again.
    """
    text_id = F.xxhash64("doc_id", "text").alias("text_id")
    return docs.select(text_id, F.struct("*").alias("row")).join(repeated_places(docs.select(text_id, "text")), "text_id", "left")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without any string of ``SPAN`` bytes that starts anywhere else too.

    ``text`` keeps what is left, without the fragments of characters that a cut can leave, and ``n_chars`` its
    length.  Null texts stay null; all rows and columns stay.
    """
    cut = F.pandas_udf(lambda t, p: pd.Series([_kept(a, b)[0].decode("utf-8", "ignore") if b is not None else a for a, b in zip(t, p)]), "string")
    rows = _with_places(docs).select("row", cut("row.text", "places").alias("left"))
    return rows.select(*(
        F.col("left").alias(c) if c == "text" else F.length("left").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col("row")[c].alias(c)
        for c in docs.columns
    ))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and stretches removed as repeated, and a SHA-256 of what is left."""

    def measure(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for t, p in zip(text, places):
            left, spans = _kept(t, p)
            removed = int((spans[:, 1] - spans[:, 0]).sum())
            rows.append((len(left) + removed, removed, len(spans), hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    measured = F.pandas_udf(measure, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    rows = _with_places(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", measured("row.text", "places").alias("m")).select("doc_id", "m.*")
