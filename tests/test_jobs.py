"""Streaming jobs against their batch equivalents, and a small training run."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from versecraft.ml.training import TrainConfig, train_and_evaluate
from versecraft.operators.classify import score_with_model
from versecraft.operators.labels import LabelSet
from versecraft.operators.search import flatten_search_pages
from versecraft.plans.common import table
from versecraft.session import job_dir
from versecraft.sources.models import load_model, newest_version, save_model


def land(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, like a landing folder filling up."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p:03d}")


def test_training_beats_majority_and_reloads(spark, sf001, tmp_path):
    labels = list(LabelSet.from_table(table(spark, sf001, "genre_labels")).genres)
    cfg = TrainConfig(vector_sizes=(24,), max_iters=(50,))
    result = train_and_evaluate(spark, table(spark, sf001, "base_corpus"), labels, cfg)
    folds = result.fold_metrics.collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_rows for r in folds) == result.train_rows
    assert abs(sum(r.accuracy for r in folds) / 5 - result.avg_metrics[0]) < 1e-9
    assert 0.0 <= result.test_accuracy <= 1.0
    assert result.test_accuracy > 0.35  # the most frequent label holds under 30% of rows

    where = job_dir(spark, str(tmp_path), "model")
    os.makedirs(where, exist_ok=True)
    assert not newest_version(spark, where)
    save_model(spark, result.model, where)
    save_model(spark, result.model, where)
    assert newest_version(spark, where)
    texts = table(spark, sf001, "score_requests").select("request_id", "lyrics").limit(50)
    a = result.model.transform(texts).select("request_id", "prediction", "probability").collect()
    b = load_model(where).transform(texts).select("request_id", "prediction", "probability").collect()
    assert sorted(a) == sorted(b)

    # Made-up requests: a normal text, blank ones, and punctuation only.
    asks = spark.createDataFrame(
        [(1, "kol you bellinur sacalmi"), (2, None), (3, " \t\r\n"), (4, "!!!")], "request_id BIGINT, lyrics STRING"
    )
    got = {r.request_id: r for r in score_with_model(asks, result.model, "request_id", "lyrics").collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[2].status == got[3].status == "blank" and got[2].predicted_genre is None
    assert got[1].status == got[4].status == "ok"
    assert abs(sum(got[1].probabilities.values()) - 1.0) < 1e-9
    assert got[1].predicted_genre == max(got[1].probabilities, key=got[1].probabilities.get)


def test_best_lyrics_prefers_lookup_then_page(spark, sf001):
    from versecraft.plans import collection

    best = collection.attach_best_lyrics(spark, sf001).toPandas()
    lookups = collection.attach_lookup_lyrics(spark, sf001).toPandas()
    pages = collection.attach_scraped_lyrics(spark, sf001).toPandas()
    assert len(best) == len(pages)
    merged = pages.merge(lookups[["run_id", "hit_rank", "lyrics"]], on=["run_id", "hit_rank"], how="left")
    merged = merged.merge(best[["run_id", "hit_rank", "source", "lyrics"]], on=["run_id", "hit_rank"], suffixes=("_l", "_b"))
    has_lookup = merged["lyrics_l"].notna()
    has_page = merged["page_text"].notna()
    assert (merged.loc[has_lookup, "source"] == "lookup").all()
    assert (merged.loc[~has_lookup & has_page, "source"] == "page").all()
    assert merged.loc[~has_lookup & ~has_page, "source"].isna().all()
    assert merged.loc[~has_lookup & ~has_page, "lyrics_b"].isna().all()


def test_fit_or_load_start_up(spark, sf0001, tmp_path):
    from versecraft.plans import training

    where = job_dir(spark, str(tmp_path), "served")
    os.makedirs(where, exist_ok=True)
    first = training.fit_or_load_classifier(spark, sf0001, where).first()
    assert first.action == "trained" and 0.0 <= first.test_accuracy <= 1.0 and first.n_labels >= 2
    again = training.fit_or_load_classifier(spark, sf0001, where).first()
    assert (again.action, again.test_accuracy, again.n_labels) == ("loaded", None, first.n_labels)

    partial = job_dir(spark, str(tmp_path), "partial")
    load_model(where).write().overwrite().save(f"{partial}/model")  # model written, no completion marker
    assert not newest_version(spark, partial)
    assert training.fit_or_load_classifier(spark, sf0001, partial).first().action == "trained"
    assert newest_version(spark, partial)
