"""Jobs that score with the stored genre classifier (word vectors + weights).

The stored classifier is the pair of tables ``word_vectors`` (word -> 32-wide
vector) and ``model_weights`` (per label: intercept, coefficients); its label
names come from ``genre_labels``.  Scoring is narrow per row after one join of
tokens to the vocabulary; the weights ride along with the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.functions.scoring import display_pct
from versecraft.operators.classify import score_prepared, score_texts, status
from versecraft.operators.dedup import keep_first
from versecraft.operators.metrics import accuracy, confusion, per_class
from versecraft.plans.common import corpus_stems, label_set, table


def _corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    stems = corpus_stems(spark, data_dir)
    return score_prepared(
        stems, "_row", "stems", table(spark, data_dir, "word_vectors"),
        table(spark, data_dir, "model_weights"), carry=["row_no", "label_id"],
    )


def score_corpus_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities (label order) and predicted label of every corpus text."""
    return _corpus_scores(spark, data_dir).select("row_no", "probabilities", "predicted_label")


def decode_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label ids turned back into genre names (NULL outside the label set)."""
    labels = label_set(spark, data_dir)
    scored = _corpus_scores(spark, data_dir)
    return scored.select("row_no", "predicted_label", labels.decode("predicted_label").alias("predicted_genre"))


def evaluate_saved_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the stored classifier on every labelled corpus row with text."""
    return accuracy(_corpus_scores(spark, data_dir), "label_id", "predicted_label")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted label on the labelled corpus."""
    labels = label_set(spark, data_dir)
    counts = confusion(_corpus_scores(spark, data_dir), "label_id", "predicted_label")
    return counts.select(
        "label_id", "predicted_label",
        labels.decode("label_id").alias("true_genre"),
        labels.decode("predicted_label").alias("predicted_genre"),
        "n_rows",
    )


def per_genre_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every label of the label set."""
    counts = confusion(_corpus_scores(spark, data_dir), "label_id", "predicted_label")
    return per_class(counts, table(spark, data_dir, "genre_labels"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-landed copy."""
    return keep_first(requests, ["request_id"], ["ingested_at"])


def flag_blank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every landed request row: 'blank' (nothing to score) or 'ok'."""
    requests = table(spark, data_dir, "score_requests")
    return requests.select("request_id", "ingested_at", status("lyrics").alias("status"))


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its status and scores by the stored classifier."""
    requests = distinct_requests(table(spark, data_dir, "score_requests"))
    return score_texts(
        requests, "request_id", "lyrics", table(spark, data_dir, "word_vectors"),
        table(spark, data_dir, "model_weights"), label_set(spark, data_dir), carry=["received_at"],
    )


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted genre, confidence and per-genre probabilities of every distinct request."""
    return scored_requests(spark, data_dir).select(
        "request_id", "received_at", "status", "predicted_label", "predicted_genre",
        "confidence_pct", "probabilities",
    )


def predicted_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored request, one row per genre with its probability and display percentage."""
    labels = label_set(spark, data_dir)
    ok = scored_requests(spark, data_dir).filter(F.col("status") == F.lit("ok"))
    pairs = ok.select(
        "request_id", F.explode(F.arrays_zip("class_ids", "class_probabilities")).alias("z")
    )
    return pairs.select(
        "request_id",
        F.col("z.class_ids").alias("label_id"),
        labels.decode(F.col("z.class_ids")).alias("genre"),
        F.col("z.class_probabilities").alias("probability"),
        display_pct(F.col("z.class_probabilities")).alias("pct"),
    )


def prediction_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's answer as the JSON document a scoring service returns."""
    scored = scored_requests(spark, data_dir)
    ok = F.to_json(F.struct("predicted_genre", "probabilities"))
    err = F.to_json(F.struct(F.lit("No lyrics provided").alias("error")))
    return scored.select(
        "request_id", F.when(F.col("status") == F.lit("ok"), ok).otherwise(err).alias("answer")
    )


def utc_day(at: str) -> Column:
    """UTC date of a timestamp, in a session of any time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def prediction_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of received_at, each predicted genre's share of the day's scored requests,
    next to that genre's share of the labelled corpus, to watch the served model drift.

    Blank requests are left out.  The per-day totals join back on the day, a
    key with one row per day, so no day's requests gather in one task.
    """
    labels = label_set(spark, data_dir)
    scored = scored_requests(spark, data_dir).filter(F.col("status") == F.lit("ok"))
    per_genre = scored.groupBy(utc_day("received_at").alias("day"), "predicted_label").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    per_day = per_genre.groupBy("day").agg(F.sum("n_requests").alias("day_requests"))
    corpus = table(spark, data_dir, "base_corpus")
    balance = corpus.groupBy(labels.encode("genre").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("_rows")
    ).select(
        "predicted_label",
        (F.col("_rows") / corpus.select(F.count(F.lit(1))).scalar()).alias("corpus_share"),
    )
    out = per_genre.join(per_day, "day").join(balance, "predicted_label", "left")
    return out.select(
        "day", "predicted_label", labels.decode("predicted_label").alias("predicted_genre"),
        F.col("n_requests").cast("bigint"), (F.col("n_requests") / F.col("day_requests")).alias("share"),
        F.coalesce("corpus_share", F.lit(0.0)).alias("corpus_share"),
    )


def landing_delay_by_channel(spark: SparkSession, data_dir: str, limit_hours: int = 72) -> DataFrame:
    """Per channel, landed rows, approximate median / 99th percentile / maximum of the delay
    (seconds) between received_at and ingested_at, and the share landing later than
    ``limit_hours`` — the data to size the retry dedup's watermark from.
    """
    requests = table(spark, data_dir, "score_requests")
    delay = F.unix_micros("ingested_at") - F.unix_micros("received_at")
    rows = requests.select("channel", (delay / 1e6).alias("delay_s"))
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay_s", [0.5, 0.99], 10_000).alias("_q"),
        F.max("delay_s").alias("max_delay_s"),
        F.avg((F.col("delay_s") > limit_hours * 3600).cast("double")).alias("late_share"),
    ).select(
        "channel", "rows", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s"),
        "max_delay_s", "late_share",
    )
