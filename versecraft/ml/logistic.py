"""Logistic regression over many rows: MLlib's model, found in fewer and lighter passes over them.

Document vectors vary much in a few directions and hardly in the others, which makes plain
descent slow.  One pass measures how the features vary together.  The rows are then written
along those directions, and steps are taken in a scale in which all directions count alike.  Of very
many rows, a few show first where about the loss is least; the steps over all rows go on from there.
Loss, penalty and the limit on steps are those of the given MLlib learner, and so is the kind
of model that comes out.

A direction whose variance is below a hundredth of the penalty is left out: the penalty would
hold its weight so low that it could move a row's log-odds by about 0.01 at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, OneVsRest, OneVsRestModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.session import shared_dir, ship_package

ROWS_AT_ONCE = 1000
MANY_ROWS = 100_000  # from which a first look at some rows saves passes over all
LOOKED_AT = 40_000  # of them, in one task
FEW_ROWS = 20_000  # up to here MLlib's own passes cost less, as they start faster
STEPS_KEPT = 10  # from which the next direction is chosen
CURVATURE = 0.25  # the most that the loss of one row curves
FELT = 0.01  # of the penalty, from which a direction's variance matters


def fit_learner(learner, rows: DataFrame, params: dict | None = None, few_rows: int = FEW_ROWS):
    """The learner's model of ``rows`` (features, label); ridge logistic regressions take the fast way."""
    learner = learner.copy(params or {})
    one_by_one = isinstance(learner, OneVsRest)
    base = learner.getClassifier() if one_by_one else learner
    if not isinstance(base, LogisticRegression) or base.getElasticNetParam() or not base.getStandardization() or not base.getFitIntercept():
        return learner.fit(rows)
    if rows.count() <= few_rows:
        return learner.fit(rows)
    blocks = in_blocks(rows, learner.getFeaturesCol(), learner.getLabelCol())
    try:
        n, mean, variance, together = measure(blocks)
        if np.count_nonzero(n) < 2 or len(n) == 2:  # nothing to tell apart, or only two classes
            return learner.fit(rows)
        spread = np.sqrt(np.where(variance > 1e-10 * mean**2, variance, np.inf))  # a constant feature gets no weight
        along, directions = np.linalg.eigh(together / np.outer(spread, spread))
        felt = along > max(FELT * base.getRegParam(), 1e-9)
        along, directions = along[felt], directions[:, felt] / spread[:, None]
        turned = blocks.map(lambda b: (((b[0] - mean) @ directions).astype(np.float32), b[1])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            turned.count()
            blocks.unpersist()
            classes = np.flatnonzero(n) if one_by_one else np.arange(len(n))
            weights, intercepts = descend(turned, base, along, n, classes, one_by_one)
        finally:
            turned.unpersist()
    finally:
        blocks.unpersist()
    weights = (directions @ weights).T
    intercepts = intercepts - weights @ mean
    if not one_by_one:
        return as_models(rows.sparkSession, base, len(n), [(weights, intercepts - intercepts.mean())])[0]
    fitted = {k: (weights[i : i + 1], intercepts[i : i + 1]) for i, k in enumerate(classes)}
    never = np.zeros((1, len(mean))), np.array([-np.inf])
    model = OneVsRestModel(as_models(rows.sparkSession, base, 2, [fitted.get(k, never) for k in range(len(n))]))
    return model.copy({
        model.classifier: base, model.featuresCol: learner.getFeaturesCol(), model.labelCol: learner.getLabelCol(),
        model.predictionCol: learner.getPredictionCol(),
    })


def in_blocks(rows: DataFrame, features: str, label: str) -> RDD:
    """Matrices of features with their labels, kept for the passes to come."""
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x, y = part.column("x").flatten().to_numpy(), part.column("y").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([y.tobytes()])], ["x", "y"])

    def matrices(row) -> tuple[np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y, np.int32)
        return np.frombuffer(row.x, np.float32).reshape(len(y), -1), y

    plain = rows.select(vector_to_array(features, "float32").alias("x"), F.col(label).cast("int").alias("y"))
    return plain.mapInArrow(pack, "x BINARY, y BINARY").rdd.map(matrices).persist(StorageLevel.MEMORY_AND_DISK)


def measure(blocks: RDD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows per label, and the features' means, variances and covariances."""

    def sums(part: Iterator) -> Iterator:
        found = None
        for x, y in part:
            own = np.bincount(y).astype(float), x.sum(0, dtype=float), (x.T @ x).astype(float)
            found = add(found, own) if found else own
        if found:
            yield found

    def add(a: tuple, b: tuple) -> tuple:
        longest = max(len(a[0]), len(b[0]))
        return sum(np.pad(c[0], (0, longest - len(c[0]))) for c in (a, b)), a[1] + b[1], a[2] + b[2]

    n, total, products = blocks.mapPartitions(sums).treeReduce(add)
    rows = n.sum()
    mean = total / rows
    together = products / rows - np.outer(mean, mean)
    return n, mean, np.diag(together) * rows / max(rows - 1, 1), together


def descend(
    blocks: RDD, lr: LogisticRegression, along: np.ndarray, n: np.ndarray, classes: np.ndarray, one_by_one: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (direction, class) and intercepts that tell the classes apart, or each from all others ``one_by_one``.

    ``along`` is the variance in each direction.
    """
    penalty, shape = lr.getRegParam(), (len(along) + 1, len(classes))
    scale = 1 / np.sqrt(CURVATURE * np.append(along, 1) + np.append(np.full(len(along), penalty), 0))[:, None]

    def mean_loss(slopes_at: Callable, rows: int) -> Callable:
        def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
            weights = at.reshape(shape) * scale
            total, slope = slopes_at(weights)
            held = np.vstack([weights[:-1], np.zeros(shape[1])])
            return total / rows + penalty / 2 * (held**2).sum(), ((slope / rows + penalty * held) * scale).ravel()

        return loss

    def over_all(weights: np.ndarray) -> tuple[float, np.ndarray]:
        return blocks.mapPartitions(lambda part: slopes(part, weights, classes, one_by_one)).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))

    often, most, tolerance = n[classes], lr.getMaxIter(), lr.getTol()
    start, past = np.zeros(shape), []
    start[-1] = (np.log(often / (n.sum() - often)) if one_by_one else np.log1p(often)) / scale[-1]
    if n.sum() >= MANY_ROWS:
        share = LOOKED_AT / n.sum()

        def some(task: int, part: Iterator) -> Iterator:
            rng = np.random.default_rng(task)
            for x, y in part:
                chosen = rng.random(len(y)) < share
                yield x[chosen], y[chosen]

        def look(part: Iterator) -> Iterator:
            known, steps = list(part), []
            loss = mean_loss(lambda weights: next(slopes(known, weights, classes, one_by_one)), sum(len(y) for _, y in known))
            yield least(loss, start.ravel(), most, tolerance, steps), steps

        start, past = blocks.mapPartitionsWithIndex(some).repartition(1).mapPartitions(look).first()
    best = least(mean_loss(over_all, n.sum()), start.ravel(), most, tolerance, past).reshape(shape) * scale
    return best[:-1], best[-1]


def slopes(part: Iterator, weights: np.ndarray, classes: np.ndarray, one_by_one: bool) -> Iterator:
    """The loss of these rows and its slope in each weight, the intercepts' last."""
    total, slope = 0.0, np.zeros(weights.shape)
    light = weights[:-1].astype(np.float32)
    for x, y in part:
        score, own = (x @ light).astype(float) + weights[-1], y[:, None] == classes
        if one_by_one:
            total += np.logaddexp(0, np.where(own, -score, score)).sum()
            off = 1 / (1 + np.exp(-np.clip(score, -500, 500))) - own
        else:
            score -= score.max(1, keepdims=True)
            share = np.exp(score)
            sums = share.sum(1, keepdims=True)
            total += np.log(sums).sum() - score[own].sum()
            off = share / sums - own
        slope[:-1] += x.T @ off.astype(np.float32)
        slope[-1] += off.sum(0)
    yield total, slope


def least(loss: Callable, at: np.ndarray, most: int, tolerance: float, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Where the loss is least: limited-memory BFGS, until a step gains less than ``tolerance`` of it.

    ``past`` holds the last steps and how the slope changed on them, also those of a similar loss before.
    """
    value, slope = loss(at)
    for _ in range(most):
        way, shares = -slope, []
        for step, bend in reversed(past):
            shares.append(step @ way / (step @ bend))
            way = way - shares[-1] * bend
        if past:
            way = way * (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1])
        for (step, bend), share in zip(past, reversed(shares)):
            way = way + step * (share - bend @ way / (step @ bend))
        length = 1.0
        new_value, new_slope = loss(at + way)
        while not new_value <= value + 1e-4 * length * (slope @ way):
            length /= 2
            if length < 1e-4:  # no gain left that can be told from rounding
                return at
            new_value, new_slope = loss(at + length * way)
        step, bend = length * way, new_slope - slope
        if step @ bend > 0:
            past[:] = [*past, (step, bend)][-STEPS_KEPT:]
        gain, at, value, slope = value - new_value, at + step, new_value, new_slope
        if gain <= tolerance * abs(value):
            break
    return at


def as_models(spark: SparkSession, lr: LogisticRegression, n_classes: int, fitted: list[tuple]) -> list[LogisticRegressionModel]:
    """MLlib models with these coefficients and intercepts, by way of their saved form."""
    where = f"{shared_dir(spark)}/versecraft/logistic/{uuid.uuid4().hex}"
    blank = spark.createDataFrame([(float(k), Vectors.dense([0.0])) for k in range(n_classes)], [lr.getLabelCol(), lr.getFeaturesCol()])
    lr.copy({lr.maxIter: 0}).fit(blank.coalesce(1)).write().save(where)
    saved = spark.read.parquet(f"{where}/data").schema
    models = []
    for weights, intercepts in fitted:
        matrix = DenseMatrix(*weights.shape, weights.ravel().tolist(), isTransposed=True)
        row = (n_classes, weights.shape[1], Vectors.dense(intercepts), matrix, n_classes > 2)
        spark.createDataFrame([row], saved).coalesce(1).write.mode("overwrite").parquet(f"{where}/data")
        model = LogisticRegressionModel.load(where)
        models.append(model.copy({model.maxIter: lr.getMaxIter()}))
    return models
