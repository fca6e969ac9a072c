"""The corpus pipeline over the smallest shared tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_pipeline_stages(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, data_dir)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) > 100


SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, shard STRING"
WORDS = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with repeated and missing ids, copies and a column named shard; no labels."""
    where = str(tmp_path_factory.mktemp("tables"))
    rows = [(1, WORDS), (1, WORDS), (1, "a text of its own that nothing else is like"), (None, WORDS), (None, "another one " * 9), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows], SCHEMA)
    docs.write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, "another one another one another one")], "item_id BIGINT, text STRING").write.parquet(f"{where}/benchmark.parquet")
    return where


def read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_without_labels_no_document_is_dropped_as_toxic(spark, folder):
    assert corpus_pipeline.drop_toxic_documents(spark, read(spark, folder), folder).count() == 7


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, read(spark, folder), folder)
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", WORDS, "a text of its own that nothing else is like", "another one " * 9])
    assert kept.columns == read(spark, folder).columns


def test_leaks_go(spark, folder):
    docs = read(spark, folder).withColumn("doc_id", F.coalesce("doc_id", F.lit(9)))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.count() == 5 and kept.where("doc_id = 9").count() == 0


def test_the_mix_repeats_and_leaves_out_whole_documents(spark, folder):
    mixed = corpus_pipeline.mix_to_target_weights(spark, read(spark, folder), folder)
    assert mixed.columns == read(spark, folder).columns
    assert {r.text for r in mixed.collect()} == {r.text for r in read(spark, folder).collect() if r.text}


def test_shards_replace_columns_of_the_same_name(spark, folder):
    out = corpus_pipeline.cut_into_shards(spark, read(spark, folder), folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert len({(r.shard, r.slot) for r in out.collect()}) == 7


def test_stages_take_empty_tables(spark, folder, tmp_path):
    read(spark, folder).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read(spark, tmp_path), folder).count() == 0
