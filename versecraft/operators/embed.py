"""Document vectors from a word-vector table.

A document vector is the sum of the vectors of its known tokens divided by the
number of all its tokens (unknown ones included); it is all zeros when the
document has no token or no known token.

Tokens are exploded and joined to the vocabulary.  The vocabulary is broadcast
only after its size is checked against ``broadcast_limit_bytes``; past that the
join shuffles both sides by word, where adaptive execution splits a hot word's
partition.  Sums are taken per document with map-side partial aggregation, and
since a document's tokens never leave its partition, only one row per document
crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 256 << 20


def vocabulary_stats(vectors: DataFrame, vector_col: str = "vector") -> tuple[int, int]:
    """(words, width) of a word-vector table, in one pass."""
    row = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vector_col)).alias("d")).first()
    return int(row["n"]), int(row["d"] or 0)


def fits(words: int, dims: int, limit: int) -> bool:
    """Whether a vocabulary takes at most ``limit`` bytes."""
    return words * (dims * 4 + 64) <= limit


def vocabulary_side(vectors: DataFrame, words: int, dims: int, word_col: str, vector_col: str, limit: int) -> DataFrame:
    """The vocabulary as a join side, broadcast only when its size is within ``limit``."""
    vocab = vectors.select(F.col(word_col).alias("_word"), F.col(vector_col).alias("_vec"))
    if fits(words, dims, limit):
        return F.broadcast(vocab)
    return vocab


def embed_tokens(
    df: DataFrame,
    tokens_col: str,
    vectors: DataFrame,
    key_col: str,
    carry: list[str] | tuple[str, ...] = (),
    word_col: str = "word",
    vector_col: str = "vector",
    dims: int | None = None,
    out_col: str = "vector",
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """One row per ``key_col`` with ``carry`` columns, n_tokens, n_known and the vector.

    ``key_col`` must identify rows uniquely; keep ``carry`` to small columns, as
    they travel with every token.
    """
    words, width = vocabulary_stats(vectors, vector_col)
    d = dims if dims is not None else width
    vocab = vocabulary_side(vectors, words, d, word_col, vector_col, broadcast_limit_bytes)
    toks = df.select(key_col, *carry, F.posexplode_outer(tokens_col).alias("_pos", "_word"))
    joined = toks.join(vocab, on="_word", how="left")
    sums = [F.sum(F.col("_vec")[i].cast("double")).alias(f"_s{i}") for i in range(d)]
    agg = joined.groupBy(key_col).agg(
        *[F.first(c).alias(c) for c in carry],
        F.count("_pos").cast("int").alias("n_tokens"),
        F.count("_vec").cast("int").alias("n_known"),
        *sums,
    )
    has = (F.col("n_tokens") > 0) & (F.col("n_known") > 0)
    vec = F.when(
        has, F.array(*[F.col(f"_s{i}") / F.col("n_tokens") for i in range(d)])
    ).otherwise(F.array_repeat(F.lit(0.0).cast("double"), d))
    return agg.select(key_col, *carry, "n_tokens", "n_known", vec.alias(out_col))
