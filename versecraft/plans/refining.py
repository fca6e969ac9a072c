"""Jobs that improve what the genre model learns from: its split, labels, reviews and settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.functions.text import is_blank
from versecraft.ml.applying import add_vectors, apply_model, fit_on_stems
from versecraft.ml.logistic import fit_learner
from versecraft.ml.training import TrainConfig, labelled_rows, learner, sized, spread, whole_model, word2vec
from versecraft.ml.word_vectors import average_pieces, learn_pieces
from versecraft.operators.components import connected_components
from versecraft.operators.metrics import accuracy
from versecraft.operators.near_copies import merged, near_copy_links, word_runs
from versecraft.operators.prepare import cleanse_texts, prepare_stems, tokenize_texts
from versecraft.operators.split import fold_of, hash_unit, is_train
from versecraft.plans.collection import build_training_corpus
from versecraft.plans.common import label_set, table
from versecraft.plans.reviews import reviewed_requests
from versecraft.plans.scoring import distinct_requests
from versecraft.plans.training import STANDARD_TRAINING
from versecraft.session import job_dir
from versecraft.sources.models import mark_complete, new_version, save_model

GRID = STANDARD_TRAINING.with_(vector_sizes=(100, 300, 500), reg_params=(0.001, 0.01, 0.1))
# Rounds of a search over settings: the share of the points that take part, and of the rows they are fitted on.
ROUNDS = ((1.0, 0.2), (0.25, 1.0))
SURE = 0.5  # of a genre's usual probability, from which it is suggested
SUSPECTS = "row_no BIGINT, genre STRING, suggested_genre STRING, genre_probability DOUBLE, suggested_probability DOUBLE"


def split_without_leakage(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Group and side of every song; songs with the same artist and title, or nearly the same text, share both.

    A group's side depends only on the seed and its smallest row_no.
    """
    songs = table(spark, data_dir, "base_corpus").dropDuplicates(["row_no"]).select(
        "row_no", "artist_name", "track_name", label_set(spark, data_dir).encode("genre").alias("label_id"), "lyrics"
    ).checkpoint()
    words = tokenize_texts(cleanse_texts(songs.select("row_no", "lyrics"))).select(
        F.col("row_no").alias("id"), F.filter("tokens", lambda t: t != "").alias("words")
    )
    copies = near_copy_links(words.select("id", word_runs("words").alias("runs")))
    first = songs.groupBy("artist_name", "track_name").agg(F.min("row_no").alias("b"))  # a join on null names links nothing
    titles = songs.join(merged(first), ["artist_name", "track_name"]).select(F.col("row_no").alias("a"), "b")
    groups = connected_components(copies.unionAll(titles)).withColumnsRenamed({"node": "row_no", "component": "group_no"})
    return songs.join(merged(groups), "row_no", "left").withColumn("group_no", F.coalesce("group_no", "row_no")).select(
        "row_no", "group_no", "label_id", is_train("group_no", ratio, seed).alias("is_train")
    )


def judge_unseen(songs: DataFrame, n_labels: int, cfg: TrainConfig) -> DataFrame | None:
    """(row_no, label, p): probabilities by label for each song, from a model that never saw its text.

    None if all songs have one text, or fall into one fold: then there is nothing to learn from.
    """
    prepared = prepare_stems(songs.withColumn("fold", fold_of("lyrics", cfg.num_folds, cfg.seed))).drop("lyrics").checkpoint()
    folds = [r.fold for r in prepared.select("fold").distinct().collect()]
    if len(folds) < 2:
        return None
    cfg = sized(cfg, prepared)
    pieces = learn_pieces(word2vec(cfg), prepared, "fold", cfg.num_folds)

    def judge(fold: int) -> DataFrame:
        others = F.col("fold") != fold
        model = fit_on_stems(word2vec(cfg), learner(cfg, n_labels), prepared.where(others), pieces=pieces.where(others))
        scored = apply_model(model, prepared.where(F.col("fold") == fold), ["row_no", "label"])
        return scored.select("row_no", F.col("label").cast("int").alias("label"), vector_to_array("probability").alias("p")).checkpoint()

    with ThreadPoolExecutor(cfg.parallelism) as pool:
        return reduce(DataFrame.unionAll, pool.map(judge, folds))


def suspect_genre_labels(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Songs whose genre label is probably wrong, with the likelier genre.

    Each song is judged by a model that never saw its text.  Another genre is suggested if
    it is likelier than the label, and at least half as likely as it is, on average, for the
    songs that bear it: a model that is never sure of a genre needn't be sure here either.
    """
    labels = label_set(spark, data_dir)
    songs = table(spark, data_dir, "base_corpus").dropDuplicates(["row_no"]).where(
        ~is_blank("lyrics") & F.col("genre").isin(labels.known)
    ).select("row_no", "lyrics", labels.encode("genre").cast("double").alias("label"))
    judged = judge_unseen(songs, len(labels.genres), cfg)
    if judged is None:
        return spark.createDataFrame([], SUSPECTS)
    own = F.coalesce(F.get("p", F.col("label")), F.lit(0.0))
    usual = {r.label: r.p for r in judged.groupBy("label").agg(F.avg(own).alias("p")).collect()}
    likelier = [
        F.when((F.get("p", F.lit(i)) >= SURE * p) & (F.get("p", F.lit(i)) > own), F.struct(F.get("p", F.lit(i)).alias("p"), F.lit(i).alias("label")))
        for i, p in usual.items()
    ]
    return judged.select("row_no", "label", own.alias("own"), F.array_max(F.array(*likelier)).alias("best")).where("best IS NOT NULL").select(
        "row_no", labels.decode("label").alias("genre"), labels.decode("best.label").alias("suggested_genre"),
        F.col("own").alias("genre_probability"), F.col("best.p").alias("suggested_probability"),
    )


def train_with_listener_labels(spark: SparkSession, data_dir: str, cfg: TrainConfig = STANDARD_TRAINING) -> DataFrame:
    """Train with and without the texts that listeners labelled, and save the model that is right more often.

    Both models are tested on the same fifth of the reviewed texts, which neither has seen,
    not even as a corpus row.  A tie saves the model trained on the corpus alone.
    """
    labels = label_set(spark, data_dir)
    genres = reviewed_requests(spark, data_dir).where("labelled_genre IS NOT NULL").select("request_id", F.col("labelled_genre").alias("genre"))
    reviewed = distinct_requests(table(spark, data_dir, "score_requests")).join(genres, "request_id").select(
        "genre", "lyrics", F.when(is_train("lyrics", cfg.train_ratio, cfg.seed), "review").otherwise("test").alias("part")
    ).checkpoint()
    tested = reviewed.where("part = 'test'")
    corpus = labelled_rows(build_training_corpus(spark, data_dir)).select("genre", "lyrics", F.lit("corpus").alias("part"))
    rows = corpus.join(tested.select("lyrics").distinct(), "lyrics", "left_anti").select("genre", "lyrics", "part").unionAll(reviewed)
    prepared = prepare_stems(rows).select("part", labels.encode("genre").cast("double").alias("label"), "stems").checkpoint()
    prepared = spread(prepared).checkpoint()
    cfg = sized(cfg, prepared)

    out, best = [], None
    for name, parts in (("corpus", ["corpus"]), ("corpus_and_reviews", ["corpus", "review"])):
        train = prepared.where(F.col("part").isin(parts))
        model = fit_on_stems(word2vec(cfg), learner(cfg, len(labels.genres)), train)
        right = accuracy(apply_model(model, prepared.where("part = 'test'"), ["label"]), "label", "prediction").first()
        out.append((name, train.count(), *right))
        if best is None or right.n_correct > best[0]:
            best = right.n_correct, model
    save_model(spark, whole_model(list(labels.genres), best[1]), job_dir(spark, data_dir, "listener_labels"))
    return spark.createDataFrame(out, "training_set STRING, train_rows BIGINT, test_rows BIGINT, n_correct BIGINT, accuracy DOUBLE")


def tune_classifier(spark: SparkSession, data_dir: str, cfg: TrainConfig = GRID, rounds: tuple = ROUNDS) -> DataFrame:
    """Try every setting on few rows and only the best on all; refit the winner, and save it with its held-out accuracy.

    A fifth of the training rows judges the settings.  Points with the same vector size
    share their word vectors.  The model and its ``metrics`` are in a folder of their own.
    """
    labels = label_set(spark, data_dir)
    rows = labelled_rows(table(spark, data_dir, "base_corpus"))
    prepared = prepare_stems(rows).select(
        "stems", labels.encode("genre").cast("double").alias("label"), is_train("key", cfg.train_ratio, cfg.seed).alias("train"),
        (hash_unit("key", cfg.seed, "judge") < 0.2).alias("judge"), hash_unit("key", cfg.seed, "sample").alias("place"),
    ).checkpoint()
    prepared = spread(prepared).checkpoint()
    given, cfg = cfg, sized(cfg, prepared)
    train, judges = prepared.where("train"), prepared.where("train AND judge")
    grid = [(size, reg, n) for size in cfg.vector_sizes for reg in cfg.reg_params for n in cfg.max_iters]
    at = lambda point: cfg.with_(vector_sizes=point[:1], reg_params=point[1:2], max_iters=point[2:])
    found: dict[int, tuple[int, float]] = {}

    def fit_points(size: int, points: list[int], sample: DataFrame, tasks: int) -> None:
        w2v = word2vec(cfg.with_(vector_sizes=(size,), word2vec_partitions=tasks))
        words = average_pieces(w2v, learn_pieces(w2v, sample))
        vectors, asked = (add_vectors(part, words, ["label"]).persist() for part in (sample, judges))
        n = vectors.count()
        for i in points:
            model = fit_learner(learner(at(grid[i]), len(labels.genres)), vectors)
            found[i] = n, accuracy(model.transform(asked), "label", "prediction").first().accuracy or 0.0
        vectors.unpersist()
        asked.unpersist()

    for points_share, rows_share in rounds:
        ranked = sorted(range(len(grid)), key=lambda i: (-found[i][1] if i in found else 0, i))
        kept = ranked[: max(1, int(points_share * len(grid)))]
        sample = train.where(~F.col("judge") & (F.col("place") < rows_share))
        tasks = sized(given, sample).word2vec_partitions
        with ThreadPoolExecutor(cfg.parallelism) as pool:
            sizes = {size: [i for i in kept if grid[i][0] == size] for size in cfg.vector_sizes}
            list(pool.map(lambda s: fit_points(*s, sample, tasks), [s for s in sizes.items() if s[1]]))
    best = min(kept, key=lambda i: (-found[i][1], i))

    model = fit_on_stems(word2vec(at(grid[best])), learner(at(grid[best]), len(labels.genres)), train)
    out = new_version(job_dir(spark, data_dir, "tuned"))
    accuracy(apply_model(model, prepared.where("NOT train"), ["label"]), "label", "prediction").write.parquet(f"{out}/metrics")
    whole_model(list(labels.genres), model).write().save(f"{out}/model")
    mark_complete(spark, out)
    return spark.createDataFrame(
        [(i, *grid[i], *found[i], i == best) for i in range(len(grid))],
        "grid_index INT, vector_size INT, reg_param DOUBLE, max_iter INT, train_rows BIGINT, accuracy DOUBLE, is_best BOOLEAN",
    )
