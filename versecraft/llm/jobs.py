"""The document operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.llm import (
    collocations, decontamination, hosts, language, lexical_search, licenses, mixing, pii, quality, sharding, simhash, toxicity,
)
from versecraft.sources.tables import table_path

N_SHARDS = 24
LEAST_SCORE = 0.3  # from which a document counts as label 1
SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal bytes."""
    placed = sharding.assign_shards(read(spark, data_dir, "documents"), N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document, and when."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions")


def judge_documents_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts per document and whether its text and its host pass the quality rules."""
    return hosts.judge_by_host(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's most strongly bound phrases of two and three words."""
    return collocations.find_collocations(read(spark, data_dir, "documents"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match the words of each benchmark item."""
    index = lexical_search.index_documents(read(spark, data_dir, "documents"))
    return lexical_search.search(index, read(spark, data_dir, "benchmark"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, with their licence family."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and positions of e-mail and IP addresses, card and phone numbers, and all spans found."""
    spans = pii.find_personal_data(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id", *map(count, pii.BASE),
        F.sha2(pii.spans_text(F.filter("spans", pii.is_base)), 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def fold(id_col: str, n_folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds, F.lit(0))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of the documents outside fold 1 of 3."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 3) != 1))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model of the labelled documents outside fold 0 of 5."""
    described = quality.describe_texts(read(spark, data_dir, "documents")).checkpoint()
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = quality.score_quality(described, quality.train(described, labels, "quality"))
    return _with_prediction(scored, fold("doc_id", 5) == 0)


def toxicity_network(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Network:
    """Network trained on the labelled documents outside fold 2 of 4."""
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    return toxicity.train(docs, labels, "toxic")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_network(spark, data_dir, docs))
    return _with_prediction(scored, fold("doc_id", 4) == 2)


def _with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted")
    )
