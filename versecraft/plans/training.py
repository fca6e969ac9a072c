"""Training jobs: split, folds, word vectors, classifier fit, cross-validation.

``train_and_evaluate_classifier`` writes its artifacts (model, per-fold
metrics, grid summary, metrics) below the job folder and marks them complete;
the reporting jobs read those artifacts and train only when none are complete,
so one training run serves them all.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.ml.applying import apply_model
from versecraft.ml.training import (
    TrainConfig,
    TrainingResult,
    grid_rows,
    model_statistics,
    sized,
    train_and_evaluate,
    word2vec,
)
from versecraft.ml.word_vectors import average_pieces, learn_pieces
from versecraft.operators.classify import score_with_model, status
from versecraft.operators.embed import embed_tokens
from versecraft.operators.labels import LabelSet
from versecraft.operators.split import fold_of, is_train
from versecraft.plans.common import corpus_stems, label_set, table
from versecraft.plans.scoring import distinct_requests
from versecraft.session import job_dir
from versecraft.sources.models import load_model, mark_complete, new_version, newest_version, save_model

STANDARD_TRAINING = TrainConfig()


def split_train_test(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Side of every corpus row, from a hash of row_no and the seed."""
    return table(spark, data_dir, "base_corpus").select("row_no", is_train("row_no", ratio, seed).alias("is_train"))


def assign_cv_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, ratio: float = 0.8) -> DataFrame:
    """Fold of every training-side corpus row, independent of the split."""
    rows = table(spark, data_dir, "base_corpus").filter(is_train("row_no", ratio, seed))
    return rows.select("row_no", fold_of("row_no", k, seed).alias("fold"))


def fit_word_vectors(
    spark: SparkSession, data_dir: str, vector_size: int = 500, min_count: int = 0, partitions: int | None = None
) -> DataFrame:
    """Skip-gram word vectors fitted on the prepared stems of every corpus text.

    Standard settings (window 5, one pass, step 0.025, seed 42, sentences cut at 1000 tokens).
    """
    stems = corpus_stems(spark, data_dir).select("stems").checkpoint()
    cfg = STANDARD_TRAINING.with_(vector_sizes=(vector_size,), min_count=min_count, word2vec_partitions=partitions)
    w2v = word2vec(sized(cfg, stems))
    model = average_pieces(w2v, learn_pieces(w2v, stems))
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def fit_genre_classifier(
    spark: SparkSession, data_dir: str, reg_param: float = 0.01, max_iter: int = 100
) -> DataFrame:
    """Multinomial logistic regression on the stored-word-vector document vectors.

    One row per label id 0..K-1 (K = largest label + 1); classes without rows
    get a NULL intercept and zero coefficients.
    """
    stems = corpus_stems(spark, data_dir)
    vectors = embed_tokens(stems, "stems", table(spark, data_dir, "word_vectors"), key_col="_row", carry=["label_id"])
    vectors = vectors.select("label_id", "vector").checkpoint()
    # Numbered without gaps for the fit: a class without rows would shift all intercepts.
    present = sorted(r.label_id for r in vectors.select("label_id").distinct().collect())
    number = F.array_position(F.array(*map(F.lit, present)), F.col("label_id")) - 1
    data = vectors.select(number.cast("double").alias("label"), array_to_vector("vector").alias("features"))
    lr = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, tol=1e-9, family="multinomial", standardization=True,
        elasticNetParam=0.0, fitIntercept=True,
    )
    model = lr.fit(data)
    fitted = dict(zip(present, zip(model.interceptVector.toArray().tolist(), model.coefficientMatrix.toArray().tolist())))
    rows = [(i, *fitted.get(i, (None, [0.0] * model.numFeatures))) for i in range(present[-1] + 1)]
    return spark.createDataFrame(rows, "label_id INT, intercept DOUBLE, coefficients ARRAY<DOUBLE>")


def settings_tag(cfg: TrainConfig, labels: LabelSet) -> str:
    """Changes with any setting and with the label ids, which a saved run's metrics and model speak in."""
    return hashlib.sha1(repr((cfg, labels)).encode("utf-8")).hexdigest()[:10]


def corpus_fingerprint(corpus: DataFrame) -> str:
    """Changes with any row added to, dropped from or changed in the corpus."""
    row = corpus.agg(F.count(F.lit(1)), F.sum(F.xxhash64("row_no", "genre", "lyrics").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def training_dir(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> str:
    """Folder of the runs with these settings on the corpus and the labels as they are now."""
    tag = settings_tag(cfg, label_set(spark, data_dir))
    return job_dir(spark, data_dir, "training", tag, corpus_fingerprint(table(spark, data_dir, "base_corpus")))


def save_run(spark: SparkSession, result: TrainingResult, where: str) -> str:
    """Write a run's model and metrics to a new folder below ``where``, marked complete last; return it."""
    out = new_version(where)
    result.fold_metrics.write.mode("overwrite").parquet(f"{out}/folds")
    points = spark.createDataFrame(
        grid_rows(result.grid, result.cfg.vector_sizes[0]),
        "grid_index INT, vector_size INT, reg_param DOUBLE, max_iter INT",
    )
    summary = points.join(
        spark.read.parquet(f"{out}/folds").groupBy("grid_index").agg(F.avg("accuracy").alias("mean_accuracy")),
        "grid_index", "left",
    )
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    best = spark.read.parquet(f"{out}/summary").orderBy(F.desc("mean_accuracy"), "grid_index").first()
    metrics = spark.createDataFrame(
        [
            ("cv_accuracy", float(best["mean_accuracy"]), result.train_rows),
            ("test_accuracy", result.test_accuracy, result.test_rows),
        ],
        "metric STRING, value DOUBLE, n_rows BIGINT",
    )
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    counts = spark.createDataFrame(result.test_counts, "label_id INT, predicted_label INT, n_rows BIGINT")
    counts.write.mode("overwrite").parquet(f"{out}/confusion")
    result.model.write().save(f"{out}/model")
    mark_complete(spark, out)
    return out


def run_training(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> str:
    """Train, cross-validate and evaluate on the base corpus; return the folder with the model and metrics."""
    labels = list(label_set(spark, data_dir).genres)
    result = train_and_evaluate(spark, table(spark, data_dir, "base_corpus"), labels, cfg)
    return save_run(spark, result, training_dir(spark, data_dir, cfg))


def trained(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> str:
    """Artifact folder of a complete training run, training first if there is none."""
    return newest_version(spark, training_dir(spark, data_dir, cfg)) or run_training(spark, data_dir, cfg)


def train_and_evaluate_classifier(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Cross-validated and held-out accuracy of a freshly trained, saved genre model."""
    out = run_training(spark, data_dir, cfg)
    return spark.read.parquet(f"{out}/metrics")


def cross_validate_classifier(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Accuracy and rows scored for every (grid point, fold)."""
    out = trained(spark, data_dir, cfg)
    return spark.read.parquet(f"{out}/folds").select(
        F.col("grid_index").cast("int"), F.col("fold").cast("int"), F.col("n_rows").cast("bigint"), "accuracy"
    )


def cross_validation_summary(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Mean fold accuracy of every grid point with its own parameters."""
    out = trained(spark, data_dir, cfg)
    return spark.read.parquet(f"{out}/summary").select(
        "grid_index", "vector_size", "reg_param", "max_iter", "mean_accuracy"
    )


def best_grid_point(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """The grid point with the best mean accuracy, ties to the first point."""
    return cross_validation_summary(spark, data_dir, cfg).orderBy(F.desc("mean_accuracy"), "grid_index").limit(1)


def classifier_statistics(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Best cross-validated accuracy and the refitted model's settings."""
    out = trained(spark, data_dir, cfg)
    stats = model_statistics(PipelineModel.load(f"{out}/model"))
    best = spark.read.parquet(f"{out}/summary").agg(F.max("mean_accuracy").alias("best_metric"))
    return best.select(
        "best_metric",
        F.lit(stats["reg_param"]).cast("double").alias("reg_param"),
        F.lit(stats["max_iter"]).cast("int").alias("max_iter"),
        F.lit(stats["vector_size"]).cast("int").alias("vector_size"),
    )


def train_with_alternative_classifier(
    spark: SparkSession, data_dir: str, learner: str = "random_forest"
) -> DataFrame:
    """Same preparation, split and folds with another multiclass learner as the last stage."""
    out = run_training(spark, data_dir, STANDARD_TRAINING.with_(learner=learner))
    return spark.read.parquet(f"{out}/metrics").select(F.lit(learner).alias("learner"), "metric", "value", "n_rows")


def predict_without_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre of every distinct request by a learner that gives no probabilities (one-vs-rest).

    Its held-out accuracy is in the run's metrics table.
    """
    model = PipelineModel.load(f"{trained(spark, data_dir, STANDARD_TRAINING.with_(learner='one_vs_rest'))}/model")
    requests = distinct_requests(table(spark, data_dir, "score_requests"))
    scored = score_with_model(requests, model, "request_id", "lyrics", carry=["received_at"])
    return scored.select("request_id", "received_at", "status", "predicted_label", "predicted_genre", "probabilities")


def _n_classes(model) -> int:
    for stage in model.stages:
        if hasattr(stage, "numClasses"):
            return int(stage.numClasses)
    return 0


def fit_or_load_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Start-up: load the model saved at ``model_dir`` if complete, else train and save it there."""
    where = model_dir or job_dir(spark, data_dir, "served_model")
    if newest_version(spark, where):
        model = load_model(where)
        row = ("loaded", None, _n_classes(model))
    else:
        out = trained(spark, data_dir)
        model = PipelineModel.load(f"{out}/model")
        save_model(spark, model, where)
        acc = spark.read.parquet(f"{out}/metrics").filter(F.col("metric") == "test_accuracy").first()["value"]
        row = ("trained", acc, _n_classes(model))
    return spark.createDataFrame([row], "action STRING, test_accuracy DOUBLE, n_labels INT")


def _request_scores(model, requests: DataFrame, suffix: str) -> DataFrame:
    scored = apply_model(model, requests.select("request_id", "lyrics"), ["request_id"])
    return scored.select(
        "request_id",
        F.col("prediction").cast("int").alias(f"label_{suffix}"),
        vector_to_array("probability").alias(f"p_{suffix}"),
    )


def save_and_reload_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the in-memory model and of its saved copy reloaded in a new session, side by side."""
    model = PipelineModel.load(f"{trained(spark, data_dir)}/model")
    where = job_dir(spark, data_dir, "reload_check")
    save_model(spark, model, where)
    other = spark.newSession()
    reloaded = load_model(where)
    requests = distinct_requests(table(spark, data_dir, "score_requests"))
    ok = requests.filter(status("lyrics") == F.lit("ok"))
    ok_other = distinct_requests(table(other, data_dir, "score_requests")).filter(status("lyrics") == F.lit("ok"))
    _request_scores(reloaded, ok_other, "after").write.mode("overwrite").parquet(f"{where}/scores_after")
    before = _request_scores(model, ok, "before")
    after = spark.read.parquet(f"{where}/scores_after")
    both = before.join(after, "request_id")
    diff = F.array_max(F.zip_with("p_before", "p_after", lambda a, b: F.abs(a - b)))
    return both.select("request_id", "label_before", "label_after", diff.alias("max_abs_diff"))


def predict_with_trained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every distinct request with the served genre model (loaded, or trained and saved once).

    This is the start-up-then-serve path end to end: ``fit_or_load_classifier``
    provides the model, which scores whole tables with blank texts flagged.
    """
    where = model_dir or job_dir(spark, data_dir, "served_model")
    fit_or_load_classifier(spark, data_dir, where).collect()
    model = load_model(where)
    requests = distinct_requests(table(spark, data_dir, "score_requests"))
    scored = score_with_model(requests, model, "request_id", "lyrics", carry=["received_at"])
    return scored.select(
        "request_id", "received_at", "status", "predicted_label", "predicted_genre", "confidence_pct", "probabilities"
    )
