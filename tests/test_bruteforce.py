"""Jobs without a SQL statement, checked against plain pandas / numpy at sf0.01.

The prepared stems come from the Spark job; everything computed from them is
recomputed here row by row and compared.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from versecraft.plans import profiles, scoring, text_steps


@pytest.fixture(scope="module")
def stems(spark, sf001):
    return text_steps.lyrics_to_stems(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def vectors(spark, sf001):
    df = spark.read.parquet(f"{sf001}/word_vectors.parquet").toPandas()
    return {w: np.asarray(v, dtype=np.float64) for w, v in zip(df.word, df.vector)}


@pytest.fixture(scope="module")
def weights(spark, sf001):
    df = spark.read.parquet(f"{sf001}/model_weights.parquet").toPandas().sort_values("label_id")
    return df.label_id.tolist(), np.stack(df.coefficients.map(np.asarray)), df.intercept.to_numpy()


def embed(tokens, vectors, dims=32):
    known = [vectors[t] for t in tokens if t in vectors]
    if not tokens or not known:
        return np.zeros(dims), len(tokens), len(known)
    return np.sum(known, axis=0) / len(tokens), len(tokens), len(known)


def test_embed_lyrics(spark, sf001, stems, vectors):
    got = text_steps.embed_lyrics(spark, sf001).toPandas().sort_values("row_no").reset_index(drop=True)
    exp = stems.sort_values("row_no").reset_index(drop=True)
    assert len(got) == len(exp)
    for (_, g), tokens in zip(got.iterrows(), exp.stems):
        v, n, k = embed(list(tokens), vectors)
        assert (g.n_tokens, g.n_known) == (n, k)
        assert np.allclose(g.vector, v, rtol=1e-9, atol=1e-12)


def test_score_corpus_probabilities(spark, sf001, stems, vectors, weights):
    ids, W, b = weights
    got = scoring.score_corpus_probabilities(spark, sf001).toPandas().sort_values("row_no").reset_index(drop=True)
    exp = stems.sort_values("row_no").reset_index(drop=True)
    for (_, g), tokens in zip(got.iterrows(), exp.stems):
        z = W @ embed(list(tokens), vectors)[0] + b
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert np.allclose(g.probabilities, p, rtol=1e-9, atol=1e-12)
        assert g.predicted_label == ids[int(np.argmax(p))]


def test_predict_genres_ok_rows(spark, sf001, weights):
    ids, _, _ = weights
    got = scoring.predict_genres(spark, sf001).toPandas()
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet").toPandas()
    assert len(got) == requests.request_id.nunique()
    ok = got[got.status == "ok"]
    for _, r in ok.iterrows():
        probs = dict(r.probabilities)
        assert len(probs) == len(ids) and "unknown" not in probs
        assert math.isclose(sum(probs.values()), 1.0, rel_tol=1e-9)
        best = max(probs.values())
        assert r.predicted_genre == max(probs, key=probs.get)
        assert abs(r.confidence_pct - math.floor(best * 10000 + 0.5) / 100) < 1e-9
    blank = got[got.status == "blank"]
    assert blank.predicted_genre.isna().all() and blank.confidence_pct.isna().all()


def test_top_stems_and_vocabulary(spark, sf001, stems):
    occ, docs = Counter(), Counter()
    vocab = Counter()
    for label, tokens in zip(stems.label_id, stems.stems):
        tokens = list(tokens)
        vocab.update(tokens)
        words = [t for t in tokens if t != ""]
        occ.update((label, t) for t in words)
        docs.update((label, t) for t in set(words))
    expected = []
    for label in sorted({l for l, _ in occ}):
        ranked = sorted(((-n, t) for (l, t), n in occ.items() if l == label))[:20]
        expected += [(label, i + 1, t, -n, docs[(label, t)]) for i, (n, t) in enumerate(ranked)]
    got = profiles.top_stems_per_genre(spark, sf001).toPandas()
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)
    words = profiles.word_vector_vocabulary(spark, sf001).toPandas()
    assert dict(zip(words.word, words.occurrences)) == dict(vocab)


def test_vocabulary_estimate_and_quantiles(spark, sf001, stems):
    est = profiles.approx_vocabulary_size(spark, sf001).toPandas()
    exact = {l: len({t for ts in g.stems for t in ts if t != ""}) for l, g in stems.groupby("label_id")}
    exact[None] = len({t for ts in stems.stems for t in ts if t != ""})
    for label, value in zip(est.label_id, est.distinct_stems_estimate):
        key = None if pd.isna(label) else int(label)
        assert abs(value - exact[key]) <= 0.05 * exact[key]
    q = profiles.token_count_quantiles_by_genre(spark, sf001).toPandas()
    for _, r in q.iterrows():
        sizes = np.array([len(ts) for ts in stems[stems.label_id == r.label_id].stems])
        assert r.documents == len(sizes)
        for quant, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (sizes < v).mean() <= quant + 0.01 and (sizes <= v).mean() >= quant - 0.01


def test_out_of_vocabulary_rate(spark, sf001, stems, vectors):
    got = profiles.out_of_vocabulary_rate(spark, sf001).toPandas().set_index("label_id")
    assert len(got) == 9
    for label, g in stems.groupby("label_id"):
        tokens = [t for ts in g.stems for t in ts]
        unknown = sum(t not in vectors for t in tokens)
        assert got.loc[label, "tokens"] == len(tokens) and got.loc[label, "unknown_tokens"] == unknown


def test_metrics_from_scores(spark, sf001):
    scores = scoring.score_corpus_probabilities(spark, sf001).toPandas()
    labels = text_steps.encode_genre_labels(spark, sf001).toPandas().drop_duplicates("row_no")
    rows = scores.merge(labels[["row_no", "label_id"]], on="row_no")
    assert len(rows) == len(scores)
    ev = scoring.evaluate_saved_classifier(spark, sf001).first()
    assert ev.n_rows == len(rows) and ev.n_correct == int((rows.label_id == rows.predicted_label).sum())
    cm = scoring.confusion_matrix(spark, sf001).toPandas()
    exp = rows.groupby(["label_id", "predicted_label"]).size()
    got = cm.set_index(["label_id", "predicted_label"]).n_rows
    assert got.sort_index().to_dict() == exp.sort_index().to_dict()
    pr = scoring.per_genre_precision_recall(spark, sf001).toPandas().set_index("label_id")
    assert len(pr) == 9
    for k, r in pr.iterrows():
        tp = int(((rows.label_id == k) & (rows.predicted_label == k)).sum())
        support, predicted = int((rows.label_id == k).sum()), int((rows.predicted_label == k).sum())
        assert (r.support, r.predicted, r.true_positives) == (support, predicted, tp)
        if predicted and support:
            p, q = tp / predicted, tp / support
            assert math.isclose(r.f1, 0.0 if p + q == 0 else 2 * p * q / (p + q), rel_tol=1e-12)


def test_distribution_and_json_follow_predictions(spark, sf001):
    import json

    pred = scoring.predict_genres(spark, sf001).toPandas().set_index("request_id")
    dist = scoring.predicted_class_distribution(spark, sf001).toPandas()
    assert set(dist.request_id) == set(pred[pred.status == "ok"].index)
    for rid, g in dist.groupby("request_id"):
        assert list(g.sort_values("label_id").label_id) == sorted(g.label_id)
        assert abs(g.pct.sum() - 100) <= 0.05
        probs = dict(pred.loc[rid].probabilities)
        assert all(math.isclose(probs[gn], p, rel_tol=1e-12) for gn, p in zip(g.genre, g.probability))
    answers = scoring.prediction_json_records(spark, sf001).toPandas().set_index("request_id")
    for rid, a in answers.answer.items():
        doc = json.loads(a)
        if pred.loc[rid].status == "ok":
            assert doc["predicted_genre"] == pred.loc[rid].predicted_genre and len(doc["probabilities"]) == 8
        else:
            assert doc == {"error": "No lyrics provided"}


def test_fitted_word_vectors_cover_vocabulary(spark, sf001):
    from versecraft.plans import training

    fitted = training.fit_word_vectors(spark, sf001, vector_size=16).toPandas()
    vocab = profiles.word_vector_vocabulary(spark, sf001).toPandas()
    assert set(fitted.word) == set(vocab.word) and "" in set(fitted.word)
    assert all(len(v) == 16 and np.isfinite(v).all() for v in fitted.vector)


def test_fitted_classifier_shape(spark, sf001):
    from versecraft.plans import training

    rows = training.fit_genre_classifier(spark, sf001).toPandas().sort_values("label_id")
    assert list(rows.label_id) == list(range(len(rows)))
    assert all(len(c) == 32 for c in rows.coefficients)
    present = rows.intercept.notna()
    assert abs(rows.intercept[present].sum()) < 1e-6


def test_label_vocabulary_overlap(spark, sf001, stems):
    vocab = {l: {t for ts in g.stems for t in ts if t != ""} for l, g in stems.groupby("label_id")}
    got = profiles.label_vocabulary_overlap(spark, sf001).toPandas()
    expected = {}
    for a in vocab:
        for b in vocab:
            if a < b and vocab[a] & vocab[b]:
                inter = len(vocab[a] & vocab[b])
                expected[(a, b)] = (len(vocab[a]), len(vocab[b]), inter, inter / len(vocab[a] | vocab[b]))
    assert {(r.label_a, r.label_b): (r.stems_a, r.stems_b, r.shared_stems, pytest.approx(r.jaccard)) for r in got.itertuples()} == expected


def test_prediction_drift_by_day(spark, sf001):
    pred = scoring.predict_genres(spark, sf001).toPandas()
    ok = pred[pred.status == "ok"].copy()
    ok["day"] = pd.to_datetime(ok.received_at).dt.date
    exp = ok.groupby(["day", "predicted_label"]).size()
    got = scoring.prediction_drift_by_day(spark, sf001).toPandas()
    assert got.set_index(["day", "predicted_label"]).n_requests.sort_index().to_dict() == exp.sort_index().to_dict()
    for _, g in got.groupby("day"):
        assert math.isclose(g.share.sum(), 1.0, rel_tol=1e-9)
    shares = profiles.genre_balance(spark, sf001).toPandas().set_index("label_id").share
    for _, r in got.iterrows():
        assert math.isclose(r.corpus_share, shares[r.predicted_label], rel_tol=1e-12)


def test_landing_delay_by_channel(spark, sf001):
    req = spark.read.parquet(f"{sf001}/score_requests.parquet").toPandas()
    req["delay"] = (pd.to_datetime(req.ingested_at) - pd.to_datetime(req.received_at)).dt.total_seconds()
    got = scoring.landing_delay_by_channel(spark, sf001).toPandas().set_index("channel")
    for channel, g in req.groupby("channel"):
        r = got.loc[channel]
        d = g.delay.to_numpy()
        assert r["rows"] == len(d) and math.isclose(r.max_delay_s, d.max(), rel_tol=1e-9)
        for q, v in ((0.5, r.p50_delay_s), (0.99, r.p99_delay_s)):
            assert (d < v).mean() <= q + 0.01 and (d <= v).mean() >= q - 0.01
        assert math.isclose(r.late_share, (d > 72 * 3600).mean(), abs_tol=1e-12)
