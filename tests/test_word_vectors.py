"""Word vectors that are learned once per fold and averaged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from versecraft.ml.training import TrainConfig, word2vec
from versecraft.ml.word_vectors import average_pieces, learn_pieces


@pytest.fixture
def w2v(spark):
    return word2vec(TrainConfig(vector_sizes=(16,), word2vec_iterations=3))


def made_up_songs(spark):
    """Two kinds of made-up songs whose words never meet; each fold has 30 of either kind and a word of its own."""
    kinds = (["sun", "sea", "sand"], ["snow", "ice", "frost"])
    rows = [(fold, [*np.random.default_rng(100 * fold + i).choice(kinds[i % 2], 20).tolist(), f"only{fold}"]) for fold in range(3) for i in range(60)]
    return spark.createDataFrame(rows, "fold INT, stems ARRAY<STRING>").coalesce(1)


def vectors(model):
    return {r.word: r.vector.toArray() for r in model.getVectors().collect()}


def test_a_fold_left_out_has_no_part_in_the_vectors(spark, w2v):
    songs = made_up_songs(spark)
    others = F.col("fold") != 1
    pieces = learn_pieces(w2v, songs, "fold", 3)
    left_out = vectors(average_pieces(w2v, pieces.where(others)))
    alone = vectors(average_pieces(w2v, learn_pieces(w2v, songs.where(others), "fold", 3)))
    assert set(left_out) == set(alone) == {"sun", "sea", "sand", "snow", "ice", "frost", "only0", "only2"}
    assert all(np.allclose(left_out[word], alone[word], atol=1e-5) for word in alone)
    # Every token is learned from once, whatever the number of folds scored.
    assert pieces.agg(F.sum("n")).first()[0] == songs.select(F.explode("stems")).count()


def test_words_that_stand_together_are_alike(spark, w2v):
    found = vectors(average_pieces(w2v, learn_pieces(w2v.copy({w2v.numPartitions: 2, w2v.maxIter: 30}), made_up_songs(spark))))
    alike = lambda a, b: found[a] @ found[b] / np.linalg.norm(found[a]) / np.linalg.norm(found[b])
    assert min(alike("sun", "sea"), alike("ice", "snow")) > max(alike("sun", "ice"), alike("sea", "snow")) + 0.2


def test_texts_without_words_and_rare_words(spark, w2v):
    rows = spark.createDataFrame([(["a", "b", "a"],), ([],), (None,), (["a", ""],)], "stems ARRAY<STRING>")
    assert set(vectors(average_pieces(w2v, learn_pieces(w2v, rows)))) == {"a", "b", ""}
    rare = w2v.copy({w2v.minCount: 2})
    assert set(vectors(average_pieces(rare, learn_pieces(rare, rows)))) == {"a"}


def test_pieces_of_a_fold_are_averaged_at_once(spark, w2v):
    pieces = learn_pieces(w2v.copy({w2v.numPartitions: 9}), made_up_songs(spark), "fold", 3)
    assert pieces.count() == pieces.select("fold", "word").distinct().count() == 3 * 7
    assert pieces.agg(F.sum("n")).first()[0] == 3 * 60 * 21
