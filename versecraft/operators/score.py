"""Scoring document vectors with a table of multinomial logistic-regression weights.

The weights table (one row per label: intercept, coefficients) is read once per
query as a scalar subquery and travels with the plan, so scoring is a narrow
projection with no join and no shuffle.  Its size is classes x dimensions
doubles, which a classifier bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versecraft.functions.scoring import argmax, dot, softmax


def weights_value(weights: DataFrame) -> Column:
    """array<struct<label_id, intercept, coefficients>> in label order, as a scalar subquery."""
    rows = F.struct("label_id", "intercept", "coefficients")
    return weights.select(F.sort_array(F.collect_list(rows)).alias("w")).scalar()


def score_vectors(
    df: DataFrame,
    weights: DataFrame,
    vector_col: str = "vector",
    prob_col: str = "probabilities",
    label_col: str = "predicted_label",
) -> DataFrame:
    """Add class probabilities (label order) and the predicted label (ties to the smaller id).

    Also adds ``class_ids``, the label id of each probability.
    """
    out = df.withColumn("_w", weights_value(weights))
    w = F.col("_w")
    z = F.transform(w, lambda r: r["intercept"] + dot(r["coefficients"], F.col(vector_col)))
    # Logits get their own column so the optimizer keeps them computed once per row.
    out = out.withColumn("_z", z).withColumn(prob_col, softmax(F.col("_z"))).drop("_z")
    out = out.withColumn(label_col, F.get(w, argmax(F.col(prob_col)))["label_id"].cast("int"))
    return out.withColumn("class_ids", F.transform(w, lambda r: r["label_id"])).drop("_w")
