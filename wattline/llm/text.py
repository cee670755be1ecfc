"""Shared pieces: table access, the word pattern, samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than blank and the five ASCII line and tab controls.
#: ``bytes.split()`` without arguments splits UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds each table as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def n_words(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, described: Column, usable: Column | None = None
) -> tuple[list[bytes], list[int]]:
    """What ``described`` makes of the texts, and 0/1 labels, of at most ``per_class`` documents of each label.

    The documents are those with the smallest hash of their id, so every run takes the same ones.
    Texts of any length serve: they are described in Spark's tasks, and only the descriptions are
    collected.  ``usable`` narrows the rows of ``labels``.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        labels = labels.where(usable)
    order = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col(label) == value).select("doc_id", F.lit(value).alias("_label")).orderBy(order, "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    ids = chosen[0].unionByName(chosen[1])
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id")
    found = texts.select("doc_id", F.xxhash64("text").alias("mark"), "_label", described.alias("described")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["mark"], r["_label"]))
    return [bytes(r["described"]) for r in found], [r["_label"] for r in found]
