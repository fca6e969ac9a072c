"""Word vectors learned in pieces of the corpus, each in a task of its own, and averaged.

All pieces start from the same vectors.  A piece knows nothing of the others, so the pieces
of a fold can be left out afterwards: one pass over the corpus gives the vectors for every
choice of folds, as if they had been learned from those folds alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.ml import skip_gram
from versecraft.session import shared_dir, ship_package

WORDS_AT_ONCE = 1000
PLACES_PER_PIECE = 20  # so that hardly two pieces meet in one task
PIECES = "fold INT, word STRING, n BIGINT, vector BINARY"


def learn_pieces(w2v: Word2Vec, rows: DataFrame, fold: str | None = None, num_folds: int = 1) -> DataFrame:
    """(fold, word, n, vector): the words of each fold, how often they stand there, and their vectors.

    ``w2v`` holds the settings; its number of partitions is that of the pieces, at least one per
    fold.  The pieces of a fold are averaged at once, so the result grows with the folds, not the corpus.  Words rarer than its minimum count are still read as neighbours, but
    :func:`average_pieces` drops them.
    """
    ship_package(rows.sparkSession)
    column, size, window, longest = w2v.getInputCol(), w2v.getVectorSize(), w2v.getWindowSize(), w2v.getMaxSentenceLength()
    step_size, passes, seed = w2v.getStepSize(), w2v.getMaxIter(), w2v.getSeed()

    def learn(key: tuple, piece: pa.Table) -> pa.Table:
        texts = piece.column("words").combine_chunks()
        lengths = pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
        coded = pc.dictionary_encode(texts.flatten())
        words, known = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        sentence = np.repeat(np.arange(len(lengths)), lengths) * (int(lengths.max(initial=0)) // longest + 1)
        sentence += (np.arange(len(words)) - starts) // longest
        vectors = skip_gram.first_vectors(pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False), size, seed)
        if len(words):
            skip_gram.learn(words, sentence, vectors, window, step_size, passes, seed)
        return pa.table({
            "fold": pa.array([key[0].as_py()] * len(known), pa.int32()), "word": known,
            "n": np.bincount(words, minlength=len(known)), "vector": pa.array([v.tobytes() for v in vectors], pa.binary()),
        })

    per_fold = -(-w2v.getNumPartitions() // num_folds)
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(per_fold))
    dealt = rows.select((F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), place.alias("piece"), F.col(column).alias("words"))
    if per_fold == 1:
        return dealt.groupBy("fold", "piece").applyInArrow(learn, PIECES).checkpoint()
    apart = dealt.repartition(PLACES_PER_PIECE * per_fold * num_folds, "fold", "piece")
    return averaged(apart.groupBy("fold", "piece").applyInArrow(learn, PIECES).checkpoint(), ["fold", "word"]).checkpoint()


def averaged(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, with the mean vector by how often the word stands in each piece; other keys are null."""

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        counts: dict[tuple, int] = {}
        for batch in batches:
            for fold, word, n, vector in zip(*(batch.column(c).to_pylist() for c in ("fold", "word", "n", "vector"))):
                key = fold if "fold" in keys else None, word
                counts[key] = counts.get(key, 0) + n
                sums[key] = sums.get(key, 0) + np.float32(n) * np.frombuffer(vector, np.float32)
        found = list(counts)
        for start in range(0, len(found), WORDS_AT_ONCE):
            some = found[start : start + WORDS_AT_ONCE]
            yield pa.RecordBatch.from_arrays([
                pa.array([fold for fold, _ in some], pa.int32()), pa.array([word for _, word in some], pa.string()),
                pa.array([counts[key] for key in some], pa.int64()),
                pa.array([(sums[key] / np.float32(counts[key])).tobytes() for key in some], pa.binary()),
            ], ["fold", "word", "n", "vector"])

    return pieces.repartition(*keys).mapInArrow(average, PIECES)


def average_pieces(w2v: Word2Vec, pieces: DataFrame) -> Word2VecModel:
    """One vector per word, the mean over the pieces by how often the word stands in each."""
    size = w2v.getVectorSize()

    def as_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float32)
            vectors = pa.ListArray.from_arrays(np.arange(0, len(numbers) + 1, size, dtype=np.int32), numbers)
            yield pa.RecordBatch.from_arrays([batch.column("word"), vectors], ["word", "vector"])

    often = averaged(pieces, ["word"]).where(F.col("n") >= w2v.getMinCount())
    return as_model(w2v, often.mapInArrow(as_lists, "word STRING, vector ARRAY<FLOAT>"))


def as_model(w2v: Word2Vec, vectors: DataFrame) -> Word2VecModel:
    """An MLlib model that holds these vectors (word, vector), by way of its saved form."""
    spark = vectors.sparkSession
    where = f"{shared_dir(spark)}/versecraft/word_vectors/{uuid.uuid4().hex}"
    blank = spark.createDataFrame([([""],)], f"{w2v.getInputCol()} ARRAY<STRING>")
    w2v.copy({w2v.minCount: 0, w2v.numPartitions: 1}).fit(blank).write().save(where)
    vectors.write.mode("overwrite").parquet(f"{where}/data")
    return Word2VecModel.load(where)
