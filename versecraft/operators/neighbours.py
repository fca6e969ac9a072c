"""The nearest rows of each row by the cosine of their vectors, without comparing all pairs.

A sample of the vectors serves as landmarks.  Each vector is listed under its nearest
landmark and looks for its neighbours in the lists of the nearest few.  Landmarks are as
dense as the data, so lists have similar lengths; equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST_LENGTH = 1000
MAX_LANDMARKS = 16_384  # sent to every task; beyond, lists grow longer
LISTS_SEARCHED = 16
ROWS_AT_ONCE = 1000


def nearest_rows(
    rows: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector",
    list_length: int = LIST_LENGTH, lists_searched: int = LISTS_SEARCHED,
) -> DataFrame:
    """(id, rank, similar_id, similarity): up to ``k`` rows most like each row; most true neighbours are found.

    Ids must be unique.  Rows with a null or all-zero vector have no neighbours.
    """
    whole = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.exists("vector", lambda x: x != 0)
    ).checkpoint()
    # Each different vector once, under its smallest id, with as many ids as a row can need.
    same = Window.partitionBy("vector").orderBy("id")
    some = whole.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.min("id").alias("key"), F.array_sort(F.collect_list("id")).alias("ids")
    ).checkpoint()

    n_landmarks = min(MAX_LANDMARKS, some.count() // list_length + 1)
    sample = some.orderBy(F.xxhash64("key"), "key").limit(n_landmarks).select("vector").collect()
    landmarks = _unit(np.array([r.vector for r in sample], ndmin=2))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                vectors = np.array(part.column("vector").to_pylist())
                near = np.argsort(-(_unit(vectors) @ landmarks.T), axis=1, kind="stable")[:, :lists_searched]
                row = np.repeat(np.arange(len(vectors)), near.shape[1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(near.ravel().astype(np.int32)), pa.array(np.tile(np.arange(near.shape[1]) == 0, len(vectors))),
                    part.column("key").take(pa.array(row)), part.column("vector").take(pa.array(row)),
                ], ["list", "listed", "key", "vector"])

    def look(group: pd.DataFrame) -> pd.DataFrame:
        vectors, keys = _unit(np.stack(group["vector"])), group["key"].to_numpy()
        listed = group["listed"].to_numpy()
        others, names = vectors[listed], keys[listed]
        out = []
        for start in range(0, len(keys), ROWS_AT_ONCE):
            asked = keys[start : start + ROWS_AT_ONCE]
            likeness = vectors[start : start + ROWS_AT_ONCE] @ others.T
            likeness[asked[:, None] == names] = -2  # itself
            best = np.argsort(-likeness, axis=1)[:, :k]
            out += [
                (key, [(float(likeness[i, j]), int(names[j])) for j in best[i] if likeness[i, j] > -2]) for i, key in enumerate(asked)
            ]
        return pd.DataFrame(out, columns=["key", "near"])

    pair = "near ARRAY<STRUCT<similarity: DOUBLE, key: BIGINT>>"
    dealt = some.select("key", "vector").mapInArrow(deal, "list INT, listed BOOLEAN, key BIGINT, vector ARRAY<DOUBLE>")
    found = dealt.groupBy("list").applyInPandas(look, f"key BIGINT, {pair}").groupBy("key").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, k).alias("near")
    )
    # Back from vectors to rows: those with the same vector come first, as their cosine is 1.
    named = found.select("key", F.explode("near").alias("n")).select("key", F.col("n.key").alias("other"), "n.similarity")
    near = named.join(some.select(F.col("key").alias("other"), "ids"), "other").groupBy("key").agg(
        F.collect_list(F.struct("similarity", "ids")).alias("near")
    )
    groups = some.join(near, "key", "left").select(
        "vector", F.concat(F.array(F.struct(F.lit(1.0).alias("similarity"), "ids")), F.coalesce("near", F.array())).alias("near")
    )
    candidates = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct(n["similarity"].alias("similarity"), i.alias("id")))))
    best = F.slice(F.sort_array(F.filter(candidates, lambda c: c["id"] != F.col("id")), asc=False), 1, k)
    return whole.join(groups, "vector").select("id", F.posexplode(best).alias("rank", "n")).select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("n.id").alias("similar_id"), "n.similarity"
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
