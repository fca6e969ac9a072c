"""Tables and derived frames shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.operators.labels import LabelSet
from versecraft.operators.prepare import prepare_stems
from versecraft.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def label_set(spark: SparkSession, data_dir: str) -> LabelSet:
    return LabelSet.from_table(table(spark, data_dir, "genre_labels"))


def corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """base_corpus with ``_row`` identifying each physical row, copies included.

    The id is taken right at the scan, so a recomputed partition gets the same ids.
    """
    return table(spark, data_dir, "base_corpus").withColumn("_row", F.monotonically_increasing_id())


def corpus_stems(spark: SparkSession, data_dir: str, labels: LabelSet | None = None) -> DataFrame:
    """Prepared stems of every corpus row with text: _row, row_no, label_id, stems."""
    labels = labels or label_set(spark, data_dir)
    rows = corpus_rows(spark, data_dir).select(
        "_row", "row_no", labels.encode("genre").alias("label_id"), "lyrics"
    )
    return prepare_stems(rows, "lyrics", "stems").drop("lyrics")
