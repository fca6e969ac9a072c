"""Training, cross-validation and evaluation of the genre classifier.

The model is a ``PipelineModel``: label encoding and text preparation
(stateless stages), skip-gram Word2Vec, a multiclass learner (multinomial
logistic regression by default), and a decoder from label id to genre name.

Text preparation runs once on the training rows and is persisted.  Word vectors are
learned once from each fold's own rows and averaged over all folds but the one to be
scored, so they never see that fold, and no row is learned from twice.  Folds and the
train/test split come from key hashes, so they do not depend on partitioning.

Cross-validation fits the learner once per (grid point, fold) with the
point's parameter map, records rows scored and accuracy of the held-out fold,
and drops the fold model; the point with the best mean accuracy (ties to the
first) is refitted on all training rows.  Fits of different folds and points
run concurrently, as many as the driver has room for (``sized``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.ml.applying import apply_model, fit_on_stems
from versecraft.ml.stages import GenreDecoder, preparation_stages
from versecraft.ml.word_vectors import learn_pieces
from versecraft.operators.split import fold_of, is_train


TOKENS_PER_TASK = 1_500_000  # less than a minute of work; each further task costs an exchange of all word vectors
ROWS_PER_TASK = 5000
TASKS_PER_CORE = 4
MOST_FITS = 8


@dataclass(frozen=True)
class TrainConfig:
    """Settings of a training run; the defaults are the genre classifier's standard ones."""

    vector_sizes: tuple[int, ...] = (500,)
    reg_params: tuple[float, ...] = (0.01,)
    max_iters: tuple[int, ...] = (100,)
    min_count: int = 0
    window_size: int = 5
    step_size: float = 0.025
    word2vec_iterations: int = 1
    max_sentence_length: int = 1000
    word2vec_partitions: int | None = None  # tasks that train on their own rows and are averaged; None: one per TOKENS_PER_TASK
    seed: int = 42
    train_ratio: float = 0.8
    num_folds: int = 5
    parallelism: int | None = None  # fits at once; None: as many as have room in driver_share
    driver_share: float = 0.5  # of the driver's memory, for the word vectors of running fits
    learner: str = "logistic_regression"

    def with_(self, **kw) -> "TrainConfig":
        return replace(self, **kw)


def sized(cfg: TrainConfig, rows: DataFrame) -> TrainConfig:
    """The settings, with the numbers left open chosen for the ``stems`` of ``rows``.

    The tasks of a fit, which its result depends on, follow from the corpus alone.  While a
    fit runs, the driver holds up to six arrays of vocabulary times vector size: the vectors as
    read, as a map, and as sent to the tasks.  The executors hold the document vectors, which
    the learner reads in each of its iterations; fits at once share half their storage memory.
    """
    if cfg.word2vec_partitions and cfg.parallelism:
        return cfg
    found = rows.select(F.explode("stems").alias("stem")).agg(F.count("stem").alias("tokens"), F.approx_count_distinct("stem").alias("words")).first()
    room = cfg.driver_share * rows.sparkSession.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    fit_bytes = 6 * 4 * max(cfg.vector_sizes) * max(found.words, 1)
    document_bytes = 8 * max(cfg.vector_sizes) * max(rows.count(), 1)
    at_once = min(room / fit_bytes, storage_memory(rows.sparkSession) / 2 / document_bytes, MOST_FITS)
    return cfg.with_(
        word2vec_partitions=cfg.word2vec_partitions or 1 + found.tokens // TOKENS_PER_TASK,
        parallelism=cfg.parallelism or max(int(at_once), 1),
    )


def spread(rows: DataFrame) -> DataFrame:
    """The same rows in tasks of equal size, so that no core waits for the others in the many passes of a fit.

    Few rows stay as they are.
    """
    tasks = min(rows.count() // ROWS_PER_TASK, TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks) if tasks > 1 else rows


def storage_memory(spark: SparkSession) -> int:
    """Bytes in which the session can keep rows between passes."""
    stores = spark.sparkContext._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    total = 0
    while stores.hasNext():
        total += stores.next()._1()
    return total


def word2vec(cfg: TrainConfig) -> Word2Vec:
    return Word2Vec(
        inputCol="stems", outputCol="features", vectorSize=cfg.vector_sizes[0], minCount=cfg.min_count,
        windowSize=cfg.window_size, stepSize=cfg.step_size, maxIter=cfg.word2vec_iterations,
        maxSentenceLength=cfg.max_sentence_length, numPartitions=cfg.word2vec_partitions or 1, seed=cfg.seed,
    )


LEARNERS = ("logistic_regression", "random_forest", "decision_tree", "perceptron", "one_vs_rest")


def learner(cfg: TrainConfig, n_classes: int = 9):
    """The last stage: an MLlib multiclass classifier on ``features`` / ``label``.

    ``n_classes`` sizes the perceptron's output layer; the other learners read
    the number of classes from the labels.
    """
    common = dict(featuresCol="features", labelCol="label", predictionCol="prediction")
    name = cfg.learner
    if name == "logistic_regression":
        return LogisticRegression(
            regParam=cfg.reg_params[0], maxIter=cfg.max_iters[0], probabilityCol="probability", **common
        )
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=8, seed=cfg.seed, **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=10, seed=cfg.seed, **common)
    if name == "perceptron":
        return MultilayerPerceptronClassifier(
            layers=[cfg.vector_sizes[0], 64, n_classes], maxIter=cfg.max_iters[0], seed=cfg.seed, **common
        )
    if name == "one_vs_rest":  # gives no class probabilities
        return OneVsRest(classifier=LogisticRegression(regParam=cfg.reg_params[0], maxIter=cfg.max_iters[0]), **common)
    raise ValueError(f"unknown learner {name!r}; choose one of {LEARNERS}")


def param_grid(w2v: Word2Vec, clf, cfg: TrainConfig) -> list[dict]:
    grid = ParamGridBuilder().addGrid(w2v.vectorSize, list(cfg.vector_sizes))
    if isinstance(clf, LogisticRegression):
        grid = grid.addGrid(clf.regParam, list(cfg.reg_params)).addGrid(clf.maxIter, list(cfg.max_iters))
    return grid.build()


def build_pipeline(labels: list[str], cfg: TrainConfig = TrainConfig()) -> Pipeline:
    """All stages in order: encode, cleanse, tokenize, stop words, stem, Word2Vec, learner, decode."""
    return Pipeline(
        stages=preparation_stages(labels)
        + [word2vec(cfg), learner(cfg, len(labels)), GenreDecoder(labels=labels)]
    )


def whole_model(labels: list[str], fitted: PipelineModel) -> PipelineModel:
    """A model fitted on stems, with the text preparation before it and its label names after it."""
    return PipelineModel(stages=[*preparation_stages(labels), *fitted.stages, GenreDecoder(labels=labels)])


def labelled_rows(corpus: DataFrame, key_col: str = "row_no") -> DataFrame:
    """Corpus rows that can be learned from: non-NULL text, with the key that decides their side and fold."""
    return corpus.filter(F.col("lyrics").isNotNull()).select(F.col(key_col).alias("key"), "genre", "lyrics")


@dataclass
class TrainingResult:
    model: PipelineModel
    grid: list[dict]
    fold_metrics: DataFrame  # grid_index, fold, n_rows, accuracy
    avg_metrics: list[float]
    test_accuracy: float
    test_counts: list[tuple[int, int, int]]  # label, predicted label, held-out rows
    test_rows: int
    train_rows: int
    cfg: TrainConfig
    extras: dict = field(default_factory=dict)


def grid_rows(grid: list[dict], w2v_size_default: int) -> list[tuple]:
    """(grid_index, vector_size, reg_param, max_iter) for every grid point, in grid order."""
    out = []
    for i, point in enumerate(grid):
        named = {p.name: v for p, v in point.items()}
        out.append((i, int(named.get("vectorSize", w2v_size_default)), named.get("regParam"), named.get("maxIter")))
    return out


def fold_score(w2v: Word2Vec, clf, params: dict, prepared: DataFrame, pieces: DataFrame, fold: int) -> tuple[int, float]:
    """Fit on every fold but ``fold``, score ``fold``: (rows scored, accuracy).

    The fold model is dropped once scored, so the driver holds one fitted
    Word2Vec model per running fit, not one per fold and grid point.
    """
    model = fit_on_stems(w2v, clf, prepared.filter(F.col("fold") != fold), params, pieces.filter(F.col("fold") != fold))
    held = apply_model(model, prepared.filter(F.col("fold") == fold), ["label"])
    row = held.agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")
    ).first()
    return int(row["n"]), float(row["acc"]) if row["n"] else 0.0


def train_and_evaluate(
    spark: SparkSession, corpus: DataFrame, labels: list[str], cfg: TrainConfig = TrainConfig(), key_col: str = "row_no"
) -> TrainingResult:
    """Split, cross-validate on the training side, refit the best point, score held-out rows.

    Rows with the same ``key_col`` lie on one side of the split and in one fold.
    """
    rows = labelled_rows(corpus, key_col)
    train = rows.filter(is_train("key", cfg.train_ratio, cfg.seed))
    test = rows.filter(~is_train("key", cfg.train_ratio, cfg.seed))

    prep = PipelineModel(stages=preparation_stages(labels))
    # Prepared once, written to the shared checkpoint folder (cutting the
    # stemming lineage, so a lost executor re-reads instead of re-stemming),
    # and kept in memory for the fold and refit passes.
    prepared = spread(
        prep.transform(train)
        .select("label", "stems", fold_of("key", cfg.num_folds, cfg.seed).alias("fold"))
        .checkpoint(eager=True)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows = prepared.count()
        cfg = sized(cfg, prepared)
        w2v, clf, decoder = build_pipeline(labels, cfg).getStages()[-3:]
        grid = param_grid(w2v, clf, cfg)
        sizes = [size for _, size, *_ in grid_rows(grid, cfg.vector_sizes[0])]
        pieces = {size: learn_pieces(w2v.copy({w2v.vectorSize: size}), prepared, "fold", cfg.num_folds) for size in set(sizes)}
        tasks = [(g, f) for g in range(len(grid)) for f in range(cfg.num_folds)]
        with ThreadPoolExecutor(max_workers=cfg.parallelism) as pool:
            # With one grid point the winner is known up front, so its refit on
            # all training rows runs alongside the fold fits.
            early_refit = pool.submit(fit_on_stems, w2v, clf, prepared, grid[0], pieces[sizes[0]]) if len(grid) == 1 else None
            scores = list(pool.map(lambda t: fold_score(w2v, clf, grid[t[0]], prepared, pieces[sizes[t[0]]], t[1]), tasks))
            fold_rows = [(g, f, n, acc) for (g, f), (n, acc) in zip(tasks, scores)]
            avg_metrics = [
                sum(acc for (g, _), (_, acc) in zip(tasks, scores) if g == i) / cfg.num_folds
                for i in range(len(grid))
            ]
            best_index = max(range(len(grid)), key=lambda i: (avg_metrics[i], -i))
            best = early_refit.result() if early_refit else fit_on_stems(
                w2v, clf, prepared, grid[best_index], pieces[sizes[best_index]]
            )
        fold_metrics = spark.createDataFrame(fold_rows, "grid_index INT, fold INT, n_rows BIGINT, accuracy DOUBLE")
        model = PipelineModel(stages=list(prep.stages) + list(best.stages) + [decoder])
        counts = apply_model(model, test, ["label"]).groupBy(F.col("label").cast("int"), F.col("prediction").cast("int")).count().collect()
    finally:
        prepared.unpersist()
    test_rows = sum(n for *_, n in counts)
    return TrainingResult(
        model=model, grid=grid, fold_metrics=fold_metrics, avg_metrics=avg_metrics,
        test_accuracy=sum(n for label, predicted, n in counts if label == predicted) / test_rows if test_rows else None,
        test_counts=[tuple(r) for r in counts], test_rows=test_rows, train_rows=int(train_rows), cfg=cfg,
    )


def model_statistics(model: PipelineModel) -> dict:
    """Regularisation, iterations and vector size, found by stage type, not position."""
    out = {"reg_param": None, "max_iter": None, "vector_size": None}
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel):
            out["reg_param"] = float(stage.getRegParam())
            out["max_iter"] = int(stage.getMaxIter())
        elif isinstance(stage, Word2VecModel):
            out["vector_size"] = int(stage.getVectorSize())
    return out
