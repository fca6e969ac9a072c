"""Flatten search pages continuously as they land, quarantining rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.operators.search import flatten_search_pages, invalid_hits
from versecraft.session import job_dir
from versecraft.streaming.landing import read_batches, read_landing, table_glob, write_batch

HIT_SCHEMA = (
    "page_id BIGINT, run_id BIGINT, query_genre STRING, page_offset INT, position INT, hit_rank INT, "
    "track_id STRING, track_name STRING, artist_name STRING, artist_count INT, release_date STRING"
)
REJECT_SCHEMA = "page_id BIGINT, run_id BIGINT, position INT, reason STRING"


def run_page_stream(spark: SparkSession, landing: DataFrame, out_dir: str) -> None:
    """Process every landed page once: hits to ``out_dir/hits``, rejects to ``out_dir/quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(flatten_search_pages(batch), f"{out_dir}/hits", batch_id)
            write_batch(invalid_hits(batch), f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    query = (
        landing.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every page landed so far; a restart resumes from the checkpoint."""
    glob, base = table_glob(data_dir, "search_pages")
    out = job_dir(spark, data_dir, "stream", "search_pages")
    run_page_stream(spark, read_landing(spark, glob, "search_pages", base), out)
    return read_batches(spark, f"{out}/hits", HIT_SCHEMA)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side output of :func:`stream_flatten_search_pages`."""
    out = job_dir(spark, data_dir, "stream", "search_pages")
    return read_batches(spark, f"{out}/quarantine", REJECT_SCHEMA)


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search run and reason, quarantined pages and items from the stream's side output.

    Runs the page stream first (a no-op when nothing new has landed), so the
    counts cover every page landed so far; a failing run shows up as a spike of
    one reason.
    """
    stream_flatten_search_pages(spark, data_dir)
    rejects = stream_quarantine(spark, data_dir)
    return rejects.groupBy("run_id", "reason").agg(
        F.count(F.when(F.col("position").isNull(), 1)).alias("pages"),
        F.count("position").alias("items"),
    )
