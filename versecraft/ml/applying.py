"""Fit and apply genre models without sending a large vocabulary to every executor.

MLlib's word-vector stage broadcasts its whole vocabulary.  Here it does so only while
that is small; beyond, the tokens are joined to the word vectors.  Both ways give the
same document vectors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.ml.logistic import fit_learner
from versecraft.ml.word_vectors import average_pieces, learn_pieces
from versecraft.operators.embed import DEFAULT_BROADCAST_LIMIT, embed_tokens, fits


def add_vectors(df: DataFrame, model: Word2VecModel, keep: list[str], limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The ``keep`` columns of each row and the document vector of its tokens."""
    vectors, size, out = model.getVectors(), model.getVectorSize(), model.getOutputCol()
    if fits(vectors.count(), size, limit):
        return model.transform(df).select(*keep, out)
    rows = df.select(*keep, F.col(model.getInputCol()).alias("_tokens"), F.monotonically_increasing_id().alias("_row"))
    vectors = vectors.select("word", vector_to_array("vector", "float32").alias("vector"))
    found = embed_tokens(
        rows, "_tokens", vectors, key_col="_row", carry=keep, dims=size, out_col="_vector", broadcast_limit_bytes=limit
    )
    return found.select(*keep, array_to_vector("_vector").alias(out))


def apply_model(model: PipelineModel, df: DataFrame, keep: list[str], limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """What ``model.transform`` adds from the document vector on, next to the ``keep`` columns."""
    for stage in model.stages:
        df = add_vectors(df, stage, keep, limit) if isinstance(stage, Word2VecModel) else stage.transform(df)
    return df


def fit_on_stems(w2v: Word2Vec, learner, rows: DataFrame, params: dict | None = None, pieces: DataFrame | None = None) -> PipelineModel:
    """Word vectors and then the learner, fitted to rows of ``stems`` and ``label``.

    ``pieces`` are word vectors already learned from pieces of these rows.
    """
    w2v = w2v.copy(params or {})
    words = average_pieces(w2v, learn_pieces(w2v, rows) if pieces is None else pieces)
    return PipelineModel([words, fit_learner(learner, add_vectors(rows, words, ["label"]), params)])
