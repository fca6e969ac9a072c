"""Corpus file jobs: write a corpus table as CSV and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versecraft.operators.corpus import conform
from versecraft.plans.common import table
from versecraft.session import job_dir
from versecraft.sources.csv import read_corpus_csv
from versecraft.sources.csv import write_corpus_csv as _write
from versecraft.sources.tables import CORPUS_SCHEMA


def write_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus columns of every base row as a CSV folder; return it read back."""
    path = job_dir(spark, data_dir, "corpus_csv")
    _write(conform(table(spark, data_dir, "base_corpus")), path)
    return read_corpus_csv(spark, path, CORPUS_SCHEMA)
