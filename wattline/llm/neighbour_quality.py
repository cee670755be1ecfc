"""Quality of documents by the votes of their nearest labelled neighbours.

A text is described by how often it uses certain patterns: runs of character classes (small and capital
letters, digits, marks, each symbol), which need no knowledge of its language, its words, and how much it repeats
itself.  Latent semantic analysis of labelled texts reduces these counts to a few dimensions.  Every
document is compared with all labelled vectors, and the most similar ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.text import labelled_sample, table, utf8

#: Character classes by byte: 0 other marks, 1 small letters and UTF-8 continuations, 2 capitals, 3 digits,
#: 4 blanks, 5 line feeds, 6 full stops, 7 commas, 8 to 15 one symbol each.
CLASSES = bytearray(256)
for _class, _members in enumerate((bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b" \t\r", b"\n", b".", b","), 1):
    for _byte in _members:
        CLASSES[_byte] = _class
for _class, _byte in enumerate(b"#*$%&|!<", 8):
    CLASSES[_byte] = _class
CLASSES = bytes(CLASSES)
RUN, LEVELS, WORDS = 3, 16, 2048
N_TERMS = 16**RUN + 3 * LEVELS + WORDS


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of the text's class runs and hashed words, and three marks of how much it repeats itself."""
    raw = utf8(text)
    out = np.zeros(N_TERMS, np.float32)
    codes = np.frombuffer(raw.translate(CLASSES), np.uint8).astype(np.int64)
    if len(codes) >= RUN:
        runs = codes[:-2] * 256 + codes[1:-1] * 16 + codes[2:]
        out[: 16**RUN] = np.sqrt(np.bincount(runs, minlength=16**RUN) / len(runs))
    words = raw.split()
    if words:
        hashed = np.fromiter(map(crc32, raw.lower().split()), np.int64, len(words)) % WORDS
        out[-WORDS:] = 0.3 * np.sqrt(np.bincount(hashed, minlength=WORDS) / len(words))
        lines = [x for x in raw.split(b"\n") if x]
        sames = sum(map(bytes.__eq__, words, words[1:]))
        pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 1.0
        for k, share in enumerate((1 - pairs, sames / len(words), 1 - len(set(lines)) / len(lines))):
            out[16**RUN + k * LEVELS + min(LEVELS - 1, int(share * LEVELS))] = 0.3
    return out


@dataclass
class Neighbours:
    """Labelled texts as unit vectors in the latent space, and what takes a text there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: list[int], dimensions: int = 48) -> Neighbours:
        """From the ``term_counts`` of labelled texts, one in a row; without any, every score is the even prior."""
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        gram = (counts * weights).astype(np.float64)
        values, axes = np.linalg.eigh(gram @ gram.T)
        top = np.argsort(-values)[:dimensions]
        top = top[values[top] > 1e-9 * max(1.0, values.max(initial=0))]
        axes = (gram.T @ axes[:, top] / np.sqrt(values[top])).astype(np.float32)
        self = cls(weights, axes, np.zeros((0, len(top)), np.float32), np.array(labels, np.float32), float(np.mean(labels)) if labels else 0.5)
        self.vectors = self.place(counts)
        return self

    def place(self, counts: np.ndarray) -> np.ndarray:
        placed = (counts * self.weights) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None], k: int = 15, block: int = 256) -> np.ndarray:
        """Share of the votes for label 1, weighted by similarity; the prior where nothing is similar."""
        out = [np.zeros(0)]
        for at in range(0, len(texts), block):
            near = self.place(np.stack([term_counts(t) for t in texts[at : at + block]])) @ self.vectors.T
            if near.shape[1] > k:
                best = np.argpartition(-near, k, axis=1)[:, :k]
            else:
                best = np.broadcast_to(np.arange(near.shape[1]), near.shape)
            votes = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** 4
            total = votes.sum(1)
            out.append(np.where(total > 1e-9, (votes * self.labels[best]).sum(1) / np.maximum(total, 1e-9), self.prior))
        return np.clip(np.concatenate(out), 0, 1)


def neighbour_score(docs: DataFrame, labels: DataFrame, per_class: int = 1000, usable=None) -> Callable:
    """A column function from text to its score, from at most ``per_class`` labelled texts of each label."""
    described = F.pandas_udf(lambda text: pd.Series([term_counts(t).tobytes() for t in text]), "binary")
    found, marks = labelled_sample(docs, labels, "quality", per_class, described("text"), usable)
    fitted = Neighbours.fit(np.frombuffer(b"".join(found), np.float32).reshape(-1, N_TERMS), marks)
    model = docs.sparkSession.sparkContext.broadcast([getattr(fitted, f.name) for f in fields(fitted)])

    @F.pandas_udf("double")
    def scored(text: pd.Series) -> pd.Series:
        return pd.Series(Neighbours(*model.value).scores(text.tolist()))

    return scored


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of the ids that is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = neighbour_score(docs, labels, usable=fold != 0)
    return docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), scored("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
