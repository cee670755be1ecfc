"""The whole corpus pipeline on a small folder of documents."""

import shutil
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattline.llm import near_duplicates


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """The smallest tables, with some rows repeated and an id removed."""
    source = data_root / "sf0.001"
    docs = spark.read.parquet(str(source / "documents.parquet"))
    odd = docs.where("doc_id % 7 = 0").withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    docs.unionByName(odd).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copyfile(source / "labels.parquet", tmp_path / "labels.parquet")
    return str(tmp_path)


def test_stages_follow_each_other_and_keep_one_of_each_text(spark, folder, monkeypatch):
    seen = []

    def noted(name, stage):
        def run(spark, docs, tables):
            seen.append((name, docs))
            return stage(spark, docs, tables)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in corpus_pipeline.STAGES])
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert [name for name, _ in seen] == ["quality", "near_duplicates", "repeated_passages", "mixture", "pieces"]
    inputs = [docs for _, docs in seen]
    assert all(a.columns == b.columns for a, b in pairwise(inputs))
    sizes = [docs.count() for docs in inputs]
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    assert near_duplicates.keep_one_of_each(inputs[2]).count() == sizes[2]
    assert len(encoded) == sizes[4] > 0 and all(r["restored"] and len(r["ids"]) == r["n_tokens"] > 0 for r in encoded)
