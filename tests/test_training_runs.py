"""Training runs: metrics of a small grid, reuse of saved runs, and the classifier's optimum."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from versecraft.ml.applying import apply_model, fit_on_stems
from versecraft.ml.training import TrainConfig, learner, word2vec
from versecraft.operators.embed import embed_tokens
from versecraft.plans import collection, profiles, training
from versecraft.plans.common import corpus_stems, table
from versecraft.sources.csv import read_corpus_csv
from versecraft.sources.models import load_model, newest_version, new_version, save_model

SMALL = TrainConfig(vector_sizes=(8,), reg_params=(100.0, 0.01), max_iters=(20,), num_folds=2)


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A data folder of its own with a part of the corpus, so that rows can be added."""
    for name in ("genre_labels", "score_requests"):
        table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    table(spark, sf0001, "base_corpus").where("row_no % 2 = 0").write.parquet(f"{tmp_path}/base_corpus.parquet")
    return str(tmp_path)


def test_grid_metrics_and_reuse(spark, sf0001, folder):
    first = training.trained(spark, folder, SMALL)
    assert training.trained(spark, folder, SMALL) == first
    folds = training.cross_validate_classifier(spark, folder, SMALL).collect()
    summary = {r.grid_index: r for r in training.cross_validation_summary(spark, folder, SMALL).collect()}
    expected = table(spark, folder, "base_corpus").where(F.col("lyrics").isNotNull() & training.is_train("row_no")).count()
    for point, reg in enumerate(SMALL.reg_params):
        own = [r for r in folds if r.grid_index == point]
        assert sum(r.n_rows for r in own) == expected
        assert summary[point].reg_param == reg
        assert summary[point].mean_accuracy == pytest.approx(np.mean([r.accuracy for r in own]))
    best = training.best_grid_point(spark, folder, SMALL).first()
    assert best.grid_index == max(summary, key=lambda i: (summary[i].mean_accuracy, -i))
    stats = training.classifier_statistics(spark, folder, SMALL).first()
    assert (stats.best_metric, stats.reg_param, stats.max_iter, stats.vector_size) == (best.mean_accuracy, best.reg_param, 20, 8)
    table(spark, sf0001, "base_corpus").where("row_no % 2 = 1").write.mode("append").parquet(f"{folder}/base_corpus.parquet")
    spark.catalog.clearCache()
    assert training.trained(spark, folder, SMALL) != first


def test_learner_without_probabilities(spark, folder, monkeypatch):
    monkeypatch.setattr(training, "STANDARD_TRAINING", SMALL.with_(reg_params=(0.01,)))
    rows = training.predict_without_probabilities(spark, folder).collect()
    assert {r.status for r in rows} == {"ok", "blank"}
    assert all(r.probabilities == {} and r.predicted_genre for r in rows if r.status == "ok")
    assert all(r.probabilities is None and r.predicted_label is None for r in rows if r.status == "blank")


def test_models_keep_the_labels_they_were_trained_with(spark, sf0001, folder, monkeypatch):
    monkeypatch.setattr(training, "STANDARD_TRAINING", SMALL.with_(reg_params=(0.01,)))
    where = f"{folder}/model"
    named = lambda: {r.request_id: r.predicted_genre for r in training.predict_with_trained_model(spark, folder, where).collect()}
    monkeypatch.setattr(training.trained, "__defaults__", (training.STANDARD_TRAINING,))
    run, before = training.trained(spark, folder), named()
    turned = table(spark, sf0001, "genre_labels").select((8 - F.col("label_id")).alias("label_id"), "genre").collect()
    spark.createDataFrame(turned, "label_id INT, genre STRING").write.mode("overwrite").parquet(f"{folder}/genre_labels.parquet")
    spark.catalog.clearCache()
    assert len(set(before.values())) > 2 and named() == before
    assert training.trained(spark, folder) != run


def test_another_learner_beats_the_most_frequent_genre(spark, folder, monkeypatch):
    monkeypatch.setattr(training, "STANDARD_TRAINING", SMALL.with_(vector_sizes=(24,), word2vec_iterations=5, word2vec_partitions=1))
    rows = {r.metric: r for r in training.train_with_alternative_classifier(spark, folder, "random_forest").collect()}
    corpus = table(spark, folder, "base_corpus").where("lyrics IS NOT NULL")
    share = corpus.groupBy("genre").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert set(rows) == {"cv_accuracy", "test_accuracy"} and all(r.learner == "random_forest" for r in rows.values())
    assert rows["cv_accuracy"].n_rows + rows["test_accuracy"].n_rows == corpus.count()
    assert min(r.value for r in rows.values()) > share


def test_large_vocabulary_is_joined_to_the_same_vectors(spark):
    rows = spark.createDataFrame(
        [(0.0, ["a", "b", "a"]), (1.0, ["b", "c"]), (1.0, []), (0.0, ["a"])], "label DOUBLE, stems ARRAY<STRING>"
    )
    model = fit_on_stems(word2vec(SMALL.with_(min_count=2)), learner(SMALL), rows)
    sent, joined = (
        sorted((r.label, *np.round(r.features.toArray(), 6), r.prediction) for r in apply_model(model, rows, ["label"], limit).collect())
        for limit in (1 << 20, 0)
    )
    assert np.allclose(sent, joined, atol=1e-5)


def test_unfinished_save_keeps_the_earlier_model(spark, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import NGram

    where = str(tmp_path)
    save_model(spark, PipelineModel([NGram(n=2)]), where)
    kept = newest_version(spark, where)
    PipelineModel([NGram(n=3)]).write().save(f"{new_version(where)}/model")
    assert newest_version(spark, where) == kept
    assert load_model(where).stages[0].getN() == 2
    save_model(spark, PipelineModel([NGram(n=4)]), where)
    assert load_model(where).stages[0].getN() == 4


def optimum(x, y, reg):
    """Coefficients and intercepts of the penalised multinomial regression by Newton's method."""
    n, d = x.shape
    k = y.max() + 1
    scale = x.std(0, ddof=1)
    z = np.hstack([x / scale, np.ones((n, 1))])
    w = np.zeros((k, d + 1))
    ridge = np.full((k, d + 1), reg)
    ridge[:, -1] = 0

    def loss(w):
        odds = z @ w.T
        return np.mean(np.logaddexp.reduce(odds, axis=1) - odds[np.arange(n), y]) + (ridge * w * w).sum() / 2

    for _ in range(100):
        p = np.exp(z @ w.T - np.logaddexp.reduce(z @ w.T, axis=1)[:, None])
        slope = ((p - np.eye(k)[y]).T @ z / n + ridge * w).ravel()
        curve = np.einsum("na,nb,ni,nj->aibj", p, -p, z, z, optimize=True)
        for a in range(k):
            curve[a, :, a] += np.einsum("n,ni,nj->ij", p[:, a], z, z, optimize=True)
        curve = curve.reshape(slope.size, -1) / n + np.diag(ridge.ravel()) + 1e-12 * np.eye(slope.size)
        step = np.linalg.lstsq(curve, slope, rcond=1e-11)[0]
        step = step.reshape(w.shape)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-10:
            break
    return w[:, :-1] / scale, w[:, -1] - w[:, -1].mean()


def test_classifier_is_the_optimum(spark, sf0001):
    got = {r.label_id: r for r in training.fit_genre_classifier(spark, sf0001).collect()}
    stems = corpus_stems(spark, sf0001)
    rows = embed_tokens(stems, "stems", table(spark, sf0001, "word_vectors"), key_col="_row", carry=["label_id"]).select("label_id", "vector").toPandas()
    present, y = np.unique(rows.label_id, return_inverse=True)
    coefficients, intercepts = optimum(np.array(rows.vector.tolist(), float), y, 0.01)
    assert sorted(got) == list(range(present[-1] + 1))
    for i, label in enumerate(present):
        want = np.append(coefficients[i], intercepts[i])
        have = np.append(got[label].coefficients, got[label].intercept)
        assert np.all(np.abs(have - want) <= 1e-3 * np.maximum(1, np.abs(want)))
    assert all(got[i].intercept is None and not any(got[i].coefficients) for i in set(got) - set(present))


def test_corpus_build_keeps_empty_texts_apart_from_missing_ones(spark):
    schema = "row_no BIGINT, artist_name STRING, track_name STRING, release_date BIGINT, genre STRING, lyrics STRING"
    base = spark.createDataFrame([(1, "", "t", 2000, "pop", ""), (2, None, "t", 2000, "pop", None)], schema)
    new = spark.createDataFrame([], "run_id BIGINT, hit_rank INT, artist_name STRING, track_name STRING, release_year INT, genre STRING, lyrics STRING")
    rows = {r.row_no: (r.artist_name, r.lyrics) for r in collection.merged_corpus(base, new).collect()}
    assert rows == {1: ("", ""), 2: (None, None)}


def test_reads_csv_written_by_pandas(spark, tmp_path):
    # Made-up rows with everything that needs quoting.
    rows = [("a, b", 'say "hi"', 1999, "pop", "one\ntwo, three\n\"four\""), ("ü", "x", 2001, "rock", "plain")]
    columns = ["artist_name", "track_name", "release_date", "genre", "lyrics"]
    pd.DataFrame(rows, columns=columns).to_csv(tmp_path / "corpus.csv", index=False)
    assert sorted(tuple(r) for r in read_corpus_csv(spark, str(tmp_path / "corpus.csv")).collect()) == sorted(rows)


def test_duplicate_members_match_the_groups(spark, sf0001):
    groups = profiles.duplicate_lyrics_groups(spark, sf0001).collect()
    members = {tuple(r) for r in profiles.duplicate_lyrics_members(spark, sf0001).collect()}
    assert members == {(g.first_row_no, n) for g in groups for n in g.row_nos}


def test_tasks_and_fits_follow_from_the_corpus(spark, monkeypatch):
    from versecraft.ml import training as fitting

    rows = spark.createDataFrame([(["a", "b", "a"],), (["c"],), ([],), (None,)], "stems ARRAY<STRING>")
    open_settings = TrainConfig(vector_sizes=(8,))
    found = fitting.sized(open_settings, rows)
    assert (found.word2vec_partitions, found.parallelism) == (1, fitting.MOST_FITS)
    monkeypatch.setattr(fitting, "TOKENS_PER_TASK", 2)
    assert fitting.sized(open_settings, rows).word2vec_partitions == 3
    assert fitting.sized(open_settings.with_(driver_share=1e-12), rows).parallelism == 1
    assert fitting.sized(open_settings.with_(word2vec_partitions=5, driver_share=1e-12), rows.limit(0)).word2vec_partitions == 5
