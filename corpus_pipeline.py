"""Turns raw documents into token sequences for training, one written stage after the other.

Poor documents go first, then near copies, then passages that documents share.  What is left is
mixed to the sources' target weights and cut into vocabulary pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.line_quality import keep_content
from wattline.llm.near_duplicates import keep_one_of_each
from wattline.llm.piece_lattice import encode_documents
from wattline.llm.repeated_spans import cut_repeats
from wattline.llm.source_mix import mix_sources
from wattline.llm.text import table
from wattline.session import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are long enough, not repetitive, and mostly content lines."""
    return keep_content(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages found in several places out of the texts."""
    return cut_repeats(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops and repeats documents so that each source comes near its share of words."""
    return mix_sources(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each text with the 32k-piece model in ``TOKENIZER_DIR``."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mixture", mixture),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each one reads what its predecessor has written."""
    folder, docs = new_run_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}-{name}")
        docs = spark.read.parquet(path)
    return docs
