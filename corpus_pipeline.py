"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes every
stage's result to the shared folder and reads it back for the next one, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from versecraft.session import job_dir, remove_folder


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, lets pass.

    Null and empty texts pass, repeated rows each get the same answer, an empty table stays
    empty; without texts of both labels to learn from, all pass.
    """
    return toxicity.drop_toxic(docs, jobs.toxicity_network(spark, data_dir, docs), jobs.LEAST_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first row of each group of near duplicates.

    Every row is judged by its own text, so repeated, shared and missing ids make no
    difference; one of all rows without words stays; an empty table stays empty.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    copies = simhash.near_duplicate_groups(numbered, id_col="_row").where("doc_id != component_id")
    return numbered.join(copies.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark question.

    Rows without an id stay, and rows that share one stay or go together; null and empty
    texts hold no question; an empty table, of documents or questions, drops nothing.
    """
    leaks = decontamination.find_leaks(docs, jobs.read(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for.

    Texts without words have no share and go; a missing source is one of its own; repeated
    rows count as documents each; an empty table stays empty.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot; shards follow the order of the rows in the files read.

    Null texts take no bytes but have a slot, as has each repeated row; columns of the
    documents named shard or slot are replaced; an empty table stays empty.
    """
    kept = [docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")]
    row = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    placed = sharding.assign_shards(docs, jobs.N_SHARDS, order=row).select(*row, "shard", "slot")
    return docs.withColumns(row).join(placed, [*row]).select(*kept, placed["shard"], placed["slot"])


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of ``data_dir``; only the last result stays in the shared folder."""
    folder = job_dir(spark, data_dir, "corpus", uuid.uuid4().hex)
    docs, done = jobs.read(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if done:
            remove_folder(spark, done)
        done = f"{folder}/{name}"
    return docs
