"""Answering requests as they land with whichever model is in service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.operators.classify import score_with_model
from versecraft.plans.retraining import model_in_service
from versecraft.session import job_dir
from versecraft.streaming.landing import read_batches, read_landing, table_glob, write_batch
from versecraft.streaming.requests import StoredClassifier

ANSWER_SCHEMA = (
    "request_id BIGINT, ingested_at TIMESTAMP, model STRING, status STRING, predicted_genre STRING, "
    "confidence_pct DOUBLE, probabilities MAP<STRING, DOUBLE>"
)


def serving_model(spark: SparkSession, data_dir: str) -> tuple[str, Callable[..., DataFrame]]:
    """Name of the model in service ('served' or 'retrained') and how it scores rows."""
    saved = model_in_service(spark, data_dir)
    if saved is None:
        return "served", StoredClassifier.from_dir(spark, data_dir).score
    model = PipelineModel.load(saved)
    return "retrained", lambda rows, key, text, carry: score_with_model(rows, model, key, text, carry=carry)


def run_service_stream(landing: DataFrame, name: str, score: Callable[..., DataFrame], out_dir: str) -> None:
    """Append one answer per landed row (copies included) to ``out_dir/answers``.

    Rows answered in an earlier run, maybe by another model, keep their answers.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_row", F.monotonically_increasing_id())
        scored = score(rows, "_row", "lyrics", carry=["request_id", "ingested_at"]).withColumn("model", F.lit(name))
        write_batch(
            scored.select("request_id", "ingested_at", "model", "status", "predicted_genre", "confidence_pct", "probabilities"),
            f"{out_dir}/answers", batch_id,
        )

    (
        landing.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def predict_stream_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per landed request row, by the model in service when the run that answered it began."""
    glob, base = table_glob(data_dir, "score_requests")
    out = job_dir(spark, data_dir, "stream", "service")
    run_service_stream(read_landing(spark, glob, "score_requests", base), *serving_model(spark, data_dir), out)
    return read_batches(spark, f"{out}/answers", ANSWER_SCHEMA)
