"""Logistic regression in few passes against MLlib's own fit."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from versecraft.ml import logistic
from versecraft.ml.logistic import fit_learner


@pytest.fixture(scope="module")
def rows(spark):
    """Three of four classes, features of very different spread, one of them constant."""
    rng = np.random.default_rng(5)
    label = rng.choice([0, 1, 3], 600, p=[0.6, 0.3, 0.1])
    x = rng.normal(size=(600, 6)) @ rng.normal(size=(6, 6)) * [1, 10, 0.01, 1, 1, 0] + label[:, None] * [1, 2, 0, 0, 0.5, 0] + 3
    return spark.createDataFrame([(float(k), Vectors.dense(v)) for k, v in zip(label, x)], ["label", "features"]).repartition(3).cache()


def test_same_probabilities_as_mllib(rows):
    lr = LogisticRegression(regParam=0.01, maxIter=200, tol=1e-8)
    ours, exact = fit_learner(lr, rows, few_rows=0), lr.fit(rows)
    shares = lambda m: np.array(m.transform(rows).select(vector_to_array("probability")).collect())[:, 0]
    assert np.abs(shares(ours) - shares(exact)).max() < 2e-3
    assert (ours.numClasses, ours.getRegParam(), ours.getMaxIter()) == (4, 0.01, 200)


def test_one_vs_rest_predicts_as_mllib(rows):
    learner = OneVsRest(classifier=LogisticRegression(regParam=0.01, maxIter=200, tol=1e-10))
    said = lambda m: [r.prediction for r in m.transform(rows).collect()]
    ours, exact = said(fit_learner(learner, rows, few_rows=0)), said(learner.fit(rows))
    assert sum(a != b for a, b in zip(ours, exact)) <= 2
    assert set(ours) <= {0.0, 1.0, 3.0}


def test_few_passes_over_many_rows(rows, monkeypatch):
    passes = []
    whole = logistic.least
    monkeypatch.setattr(logistic, "least", lambda loss, *rest: whole(lambda at: passes.append(1) or loss(at), *rest))
    fit_learner(LogisticRegression(regParam=0.01, maxIter=100), rows, few_rows=0)
    assert 2 <= len(passes) <= 40


def test_a_first_look_saves_passes_and_changes_no_answer(rows, monkeypatch):
    lr = LogisticRegression(regParam=0.01, maxIter=200, tol=1e-8)
    passes, whole = [], logistic.least
    monkeypatch.setattr(logistic, "least", lambda loss, *rest: whole(lambda at: passes.append(1) or loss(at), *rest))
    shares = lambda m: np.array(m.transform(rows).select(vector_to_array("probability")).collect())[:, 0]
    plain = shares(fit_learner(lr, rows, few_rows=0))
    without = len(passes)
    monkeypatch.setattr(logistic, "MANY_ROWS", 0)  # all 600 rows are looked at first
    assert np.abs(shares(fit_learner(lr, rows, few_rows=0)) - plain).max() < 2e-3
    assert len(passes) - without < without / 2
