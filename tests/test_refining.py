"""Leak-free splits, suspect labels, listeners' labels, tuning and the interval of a gain."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from versecraft.operators.components import connected_components
from versecraft.operators.metrics import gain_intervals
from versecraft.operators.near_copies import near_copy_links, word_runs
from versecraft.plans import refining
from versecraft.plans.common import table
from versecraft.plans.text_steps import tokenize_lyrics
from versecraft.sources.models import load_model, newest_version

SMALL = refining.STANDARD_TRAINING.with_(vector_sizes=(32,), max_iters=(30,), word2vec_partitions=1, word2vec_iterations=5)


def runs_of(words):
    words = [w for w in words or [] if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(n, linked):
    """The smallest member of each number's group, by comparing all pairs."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near(a, b):
    return bool(a and b) and 5 * len(a & b) >= 4 * min(len(a), len(b))


def test_no_song_and_no_near_copy_on_both_sides(spark, sf0001):
    songs = sorted({r.row_no: r for r in table(spark, sf0001, "base_corpus").collect()}.values(), key=lambda r: r.row_no)
    words = {r.row_no: r.tokens for r in tokenize_lyrics(spark, sf0001).collect()}
    runs = [runs_of(words.get(r.row_no)) for r in songs]
    name = [(r.artist_name, r.track_name) if None not in (r.artist_name, r.track_name) else None for r in songs]
    want = groups_of(len(songs), lambda i, j: (name[i] is not None and name[i] == name[j]) or near(runs[i], runs[j]))
    rows = {r.row_no: r for r in refining.split_without_leakage(spark, sf0001).collect()}
    assert {i: r.group_no for i, r in rows.items()} == {r.row_no: songs[g].row_no for r, g in zip(songs, want)}
    assert len(set(want)) < len(songs)
    assert len({(r.group_no, r.is_train) for r in rows.values()}) == len(set(want))


def test_label_shares_hold(spark, sf001):
    rows = refining.split_without_leakage(spark, sf001).collect()
    sizes, trained = defaultdict(Counter), Counter()
    for r in rows:
        sizes[r.label_id][r.group_no] += 1
        trained[r.label_id] += r.is_train
    for label, groups in sizes.items():
        n = sum(groups.values())
        assert abs(trained[label] / n - 0.8) <= 2 * sum(g * g for g in groups.values()) ** 0.5 / n


def test_near_copies_equal_all_pairs(spark):
    # Made-up texts: edited copies of a few, parts of others, some with a passage that all share.
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    chorus, texts = [word() for _ in range(12)], []
    for _ in range(25):
        source = [word() for _ in range(rng.randrange(1, 60))]
        texts.append(source)
        for _ in range(rng.randrange(12)):
            copy = [word() if rng.random() < 0.03 else w for w in source]
            texts.append(rng.choice([copy, copy[: len(copy) // 2], copy + chorus, chorus + [word() for _ in range(4)]]))
    texts += [[], None, ["a"], ["a"], ["a", "b"]]
    rng.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, words ARRAY<STRING>")
    found = connected_components(near_copy_links(rows.select("id", word_runs("words").alias("runs")))).collect()
    group = {r.node: r.component for r in found}
    runs = [runs_of(t) for t in texts]
    assert [group.get(i, i) for i in range(len(texts))] == groups_of(len(texts), lambda i, j: near(runs[i], runs[j]))


def test_gain_interval_is_that_of_resampled_rows(spark):
    rng = np.random.default_rng(1)
    label = rng.choice(["pop", "rock", "jazz"], 600, p=[0.6, 0.35, 0.05])
    old = np.where(rng.random(600) < 0.6, label, "blues")
    new = np.where(label == "jazz", old, np.where(rng.random(600) < 0.75, label, "blues"))
    judged = spark.createDataFrame([tuple(map(str, r)) for r in zip(label, old, new)], "genre STRING, old STRING, new STRING")
    rows = {r.genre: r for r in gain_intervals(judged, "genre", "old", "new").collect()}
    assert set(rows) == {None, "pop", "rock", "jazz"}
    for genre, r in rows.items():
        own = np.full(600, True) if genre is None else label == genre
        change = (new == label)[own].astype(int) - (old == label)[own]
        gains = change[rng.integers(len(change), size=(20_000, len(change)))].mean(axis=1)
        low, high = np.percentile(gains, [2.5, 97.5])
        assert (r.n_rows, r.gain) == (len(change), pytest.approx(change.mean()))
        assert max(abs(r.low - low), abs(r.high - high)) <= 0.5 * gains.std() + 1 / len(change)
        assert r.verdict == ("better" if r.low > 0 else "worse" if r.high < 0 else "open")
    assert (rows["jazz"].gain, rows["jazz"].low, rows["jazz"].high, rows["jazz"].verdict) == (0, 0, 0, "open")
    assert rows[None].verdict == "better"
    assert gain_intervals(judged.limit(0), "genre", "old", "new").count() == 0


@pytest.fixture(scope="module")
def mislabelled(spark, sf001, tmp_path_factory):
    """A corpus in which one song in 20 has another genre than before, and the numbers of those songs."""
    folder = str(tmp_path_factory.mktemp("mislabelled"))
    corpus, labels = table(spark, sf001, "base_corpus").dropDuplicates(["row_no"]), table(spark, sf001, "genre_labels")
    known = sorted(r.genre for r in labels.collect() if r.genre != "unknown")
    rows = corpus.where(F.col("genre").isin(known) & F.col("lyrics").rlike("\\S")).collect()
    texts, rng = Counter(r.lyrics for r in rows), random.Random(7)
    picked = rng.sample(sorted((r.row_no, r.genre) for r in rows if texts[r.lyrics] == 1), len(rows) // 20)
    wrong = {i: rng.choice([g for g in known if g != genre]) for i, genre in picked}
    renamed = spark.createDataFrame(list(wrong.items()), "row_no BIGINT, wrong STRING")
    corpus.join(renamed, "row_no", "left").withColumn("genre", F.coalesce("wrong", "genre")).drop("wrong").write.parquet(f"{folder}/base_corpus.parquet")
    labels.write.parquet(f"{folder}/genre_labels.parquet")
    return folder, {r.row_no for r in rows}, wrong


def test_wrong_labels_are_suspected(spark, mislabelled):
    folder, songs, wrong = mislabelled
    rows = {r.row_no: r for r in refining.suspect_genre_labels(spark, folder, SMALL).collect()}
    assert len(songs) >= 500 and rows.keys() <= songs
    assert len(rows.keys() & wrong.keys()) >= 0.8 * len(wrong)
    assert len(rows.keys() - wrong.keys()) <= 0.1 * (len(songs) - len(wrong))
    for i, r in rows.items():
        assert r.suggested_probability > r.genre_probability and r.suggested_genre not in (r.genre, "unknown")
        assert r.genre == wrong.get(i, r.genre)


def test_one_text_alone_cannot_be_judged(spark):
    songs = spark.createDataFrame([(1, "la la", 0.0), (2, "la la", 1.0)], "row_no BIGINT, lyrics STRING, label DOUBLE")
    assert refining.judge_unseen(songs, 9, SMALL) is None


def test_listeners_labels_train_a_useful_model(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(refining, "job_dir", lambda *parts: str(tmp_path))
    alone, both = refining.train_with_listener_labels(spark, sf001, SMALL).collect()
    reviewed = refining.reviewed_requests(spark, sf001).where("labelled_genre IS NOT NULL").count()
    assert both.test_rows == alone.test_rows and both.train_rows - alone.train_rows == reviewed - both.test_rows
    assert all(r.accuracy == r.n_correct / r.test_rows > 0.5 for r in (alone, both))
    assert load_model(str(tmp_path)).stages[-1].getLabels()[-1] == "unknown"


def test_tuning_costs_less_than_half(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(refining, "job_dir", lambda *parts: str(tmp_path))
    grid = SMALL.with_(vector_sizes=(8, 32), reg_params=(0.01, 1.0, 100.0))
    rows = refining.tune_classifier(spark, sf001, grid).collect()
    assert [(r.grid_index, r.vector_size, r.reg_param) for r in rows] == [
        (i, size, reg) for i, (size, reg) in enumerate((s, g) for s in (8, 32) for g in (0.01, 1.0, 100.0))
    ]
    n = max(r.train_rows for r in rows)
    finalists = [r for r in rows if r.train_rows == n]
    assert len(finalists) == 1 and [r for r in rows if r.is_best] == finalists and finalists[0].reg_param == 0.01
    few = min(r.train_rows for r in rows)
    assert few * len(rows) + n * len(finalists) <= n * len(rows) / 2
    tested = spark.read.parquet(f"{newest_version(spark, str(tmp_path))}/metrics").first()
    held_out = table(spark, sf001, "base_corpus").where(F.col("lyrics").isNotNull() & ~refining.is_train("row_no")).count()
    assert tested.n_rows == held_out and tested.accuracy > 0.5
