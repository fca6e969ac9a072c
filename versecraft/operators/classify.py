"""Score texts by genre, one output row per input row.

Two routes: :func:`score_texts` uses a stored classifier given as tables (word
vectors + weights): text goes through the classifier's preparation (cleanse,
tokenize, stop words, stem), is embedded with the word-vector table and scored
with the weight table.  :func:`score_with_model` uses a fitted MLlib pipeline.
Either way blank texts (NULL, empty, white space only) are not scored: they
come back with ``status = 'blank'`` and NULL scores, so no row is lost.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.functions.scoring import display_pct
from versecraft.functions.text import is_blank
from versecraft.ml.applying import apply_model
from versecraft.ml.stages import GenreDecoder
from versecraft.operators.embed import embed_tokens
from versecraft.operators.labels import LabelSet
from versecraft.operators.prepare import prepare_stems
from versecraft.operators.score import score_vectors

def status(text: Column | str) -> Column:
    """'blank' for NULL, empty or white-space-only text, else 'ok'."""
    return F.when(is_blank(text), F.lit("blank")).otherwise(F.lit("ok"))


def score_texts(
    df: DataFrame,
    key_col: str,
    text_col: str,
    vectors: DataFrame,
    weights: DataFrame,
    labels: LabelSet,
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """One row per input row (``key_col`` unique) with status and scores.

    Output: key, carry..., status, predicted_label, predicted_genre,
    confidence_pct, probabilities (genre -> p), class_probabilities (array in
    label order), class_ids (array of label ids).
    """
    flagged = df.withColumn("status", status(text_col))
    ok = flagged.filter(F.col("status") == F.lit("ok"))
    stems = prepare_stems(ok.select(key_col, *carry, text_col), text_col, "_stems")
    emb = embed_tokens(stems, "_stems", vectors, key_col=key_col, carry=list(carry), out_col="_vec")
    scored = score_vectors(emb, weights, "_vec", "class_probabilities", "predicted_label")
    ids = F.col("class_ids")
    scored = scored.select(
        key_col, *carry, F.lit("ok").alias("status"),
        "predicted_label",
        labels.decode("predicted_label").alias("predicted_genre"),
        display_pct(F.array_max("class_probabilities")).alias("confidence_pct"),
        F.map_from_arrays(F.transform(ids, lambda i: labels.decode(i)), F.col("class_probabilities")).alias(
            "probabilities"
        ),
        "class_probabilities",
        "class_ids",
    )
    blank = flagged.filter(F.col("status") == F.lit("blank")).select(
        key_col, *carry, "status",
        F.lit(None).cast("int").alias("predicted_label"),
        F.lit(None).cast("string").alias("predicted_genre"),
        F.lit(None).cast("double").alias("confidence_pct"),
        F.lit(None).cast("map<string,double>").alias("probabilities"),
        F.lit(None).cast("array<double>").alias("class_probabilities"),
        F.lit(None).cast("array<int>").alias("class_ids"),
    )
    return scored.unionByName(blank)


def score_prepared(
    stems: DataFrame, key_col: str, stems_col: str, vectors: DataFrame, weights: DataFrame,
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Score already-prepared stems: key, carry..., probabilities (array), predicted_label."""
    emb = embed_tokens(stems, stems_col, vectors, key_col=key_col, carry=list(carry), out_col="_vec")
    return score_vectors(emb, weights, "_vec", "probabilities", "predicted_label").drop("_vec", "class_ids")


def model_labels(model) -> list[str]:
    """The genre names a fitted pipeline was trained with, by label id."""
    return next(stage.getLabels() for stage in model.stages if isinstance(stage, GenreDecoder))


def score_with_model(df: DataFrame, model, key_col: str, text_col: str, carry=()) -> DataFrame:
    """Score texts with a fitted genre ``PipelineModel``; one row per input row.

    Genres are named by the model's own label list, whatever today's label table says.

    Blank texts are not passed to the model and come back with status
    'blank' and NULL scores.  The probability map pairs label names with the
    model's probability vector, which covers the labels it was trained on.
    """
    flagged = df.withColumn("status", status(text_col))
    ok = flagged.filter(F.col("status") == F.lit("ok")).select(key_col, *carry, text_col)
    scored = apply_model(model, ok, [key_col, *carry])
    names = F.array(*map(F.lit, model_labels(model)))
    probs = vector_to_array("probability") if "probability" in scored.columns else None
    out = scored.select(
        key_col, *carry, F.lit("ok").alias("status"),
        F.col("prediction").cast("int").alias("predicted_label"),
        F.get(names, F.col("prediction").cast("int")).alias("predicted_genre"),
        (display_pct(F.array_max(probs)) if probs is not None else F.lit(None).cast("double")).alias("confidence_pct"),
        (
            F.map_from_arrays(F.slice(names, 1, F.size(probs)), probs)
            if probs is not None
            else F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<double>"))
        ).alias("probabilities"),
    )
    blank = flagged.filter(F.col("status") == F.lit("blank")).select(
        key_col, *carry, "status",
        F.lit(None).cast("int").alias("predicted_label"),
        F.lit(None).cast("string").alias("predicted_genre"),
        F.lit(None).cast("double").alias("confidence_pct"),
        F.lit(None).cast("map<string,double>").alias("probabilities"),
    )
    return out.unionByName(blank)
