"""Classification metrics as aggregates over scored tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 20_000


def accuracy(scored: DataFrame, label_col: str = "label_id", pred_col: str = "predicted_label") -> DataFrame:
    """One row: n_rows, n_correct, accuracy (NULL when there are no rows)."""
    correct = (F.col(label_col) == F.col(pred_col)).cast("int")
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("bigint").alias("n_correct"),
    ).withColumn(
        "accuracy",
        F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")),
    )


def confusion(scored: DataFrame, label_col: str = "label_id", pred_col: str = "predicted_label") -> DataFrame:
    """One row per (true, predicted) pair that occurs, with n_rows."""
    return scored.groupBy(
        F.col(label_col).alias("label_id"), F.col(pred_col).alias("predicted_label")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def per_class(confusion_table: DataFrame, labels: DataFrame) -> DataFrame:
    """Support, predicted, true positives, precision, recall and F1 for every label of ``labels``.

    Each confusion cell counts once towards its true label (support) and once
    towards its predicted label, so one aggregate over the cells gives all
    three counts; the confusion table is computed once.
    """
    sides = F.array(
        F.struct(
            F.col("label_id").alias("id"), F.col("n_rows").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
            F.when(F.col("label_id") == F.col("predicted_label"), F.col("n_rows")).otherwise(0).alias("tp"),
        ),
        F.struct(
            F.col("predicted_label").alias("id"), F.lit(0).cast("bigint").alias("support"),
            F.col("n_rows").alias("predicted"), F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    per_id = (
        confusion_table.select(F.explode(sides).alias("s"))
        .groupBy(F.col("s.id").alias("label_id"))
        .agg(
            F.sum("s.support").alias("support"),
            F.sum("s.predicted").alias("predicted"),
            F.sum("s.tp").alias("true_positives"),
        )
    )
    out = (
        labels.select("label_id", "genre")
        .join(per_id, "label_id", "left")
        .fillna(0, ["support", "predicted", "true_positives"])
    )
    p = F.when(F.col("predicted") > 0, F.col("true_positives") / F.col("predicted"))
    r = F.when(F.col("support") > 0, F.col("true_positives") / F.col("support"))
    out = out.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(
        F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double")
    ).when(
        (F.col("precision") + F.col("recall")) == 0, F.lit(0.0)
    ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select(
        "label_id", "genre",
        F.col("support").cast("bigint"), F.col("predicted").cast("bigint"),
        F.col("true_positives").cast("bigint"), "precision", "recall", "f1",
    )


def gain_intervals(judged: DataFrame, label_col: str, old_col: str, new_col: str, seed: int = 42, resamples: int = RESAMPLES) -> DataFrame:
    """Per label, and over all rows (label NULL), how much more often the new prediction is right, with a 95% interval.

    The interval is that of the gain over resamples of the rows, drawn with replacement.
    A resample's gain depends only on how many of its rows just one model gets right, so it
    is drawn from those counts, and the rows themselves are read once.  Without rows there is no result.
    """
    old, new = F.col(label_col) == F.col(old_col), F.col(label_col) == F.col(new_col)
    one_sided = lambda right, wrong: F.count_if(right & ~F.coalesce(wrong, F.lit(False)))
    counts = judged.where(F.col(label_col).isNotNull()).rollup(label_col).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(old).alias("old"), F.count_if(new).alias("new"),
        one_sided(new, old).alias("won"), one_sided(old, new).alias("lost"),
    ).where("n > 0")
    out = []
    for label, n, old_right, new_right, won, lost in counts.collect():  # one row per label
        drawn = np.random.default_rng(seed).multinomial(n, [won / n, lost / n, (n - won - lost) / n], resamples)
        low, high = (float(x) for x in np.percentile((drawn[:, 0] - drawn[:, 1]) / n, [2.5, 97.5]))
        verdict = "better" if low > 0 else "worse" if high < 0 else "open"
        out.append((label, n, old_right / n, new_right / n, new_right / n - old_right / n, low, high, verdict))
    return judged.sparkSession.createDataFrame(
        out, f"{label_col} STRING, n_rows BIGINT, old_accuracy DOUBLE, new_accuracy DOUBLE, gain DOUBLE, low DOUBLE, high DOUBLE, verdict STRING"
    )
