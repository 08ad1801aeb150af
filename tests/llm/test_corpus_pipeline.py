"""The corpus pipeline, stage by stage, on made-up documents with odd rows among them."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    words = prose(3, 300).split()
    question = prose(60, 14)
    texts = [*(prose(k, 300) for k in range(30)),
             " ".join([*words[:150], "changed", *words[151:]]),  # 30: nearly document 3
             f"{prose(40, 150)} {question} {prose(41, 150)}",  # 31: holds a benchmark question
             f"{prose(42, 900)} token=riverstone",  # 32: a made-up secret
             " ".join(hashlib.md5(bytes([k])).hexdigest()[:9] for k in range(80)),  # 33: noise
             None, "", "few words"]
    rows = [(k, t, "en", f"row {k}", "x") for k, t in enumerate(texts)]
    rows += [(7, texts[7], "en", "row 7 again", "x"), (None, prose(50, 300), None, "no id", "x"), (None, prose(50, 300), None, "no id", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _row string, component_id string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, [*range(33)]
    left = {"quality": [*ids, 7, None, None], "near_duplicates": [k for k in ids if k != 30] + [None], "benchmark_passages": [k for k in ids if k not in (30, 31)] + [None]}
    left["secrets"] = left["benchmark_passages"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert sorted((r.doc_id for r in docs.collect()), key=str) == sorted(left[name], key=str), name
    assert docs.filter(F.col("text").contains("token=riverstone")).count() == 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.filter("not lossless").count() == 0


def test_empty_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
