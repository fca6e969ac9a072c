"""Jobs that compare songs with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versecraft.operators.embed import embed_tokens
from versecraft.operators.neighbours import nearest_rows
from versecraft.operators.prepare import prepare_stems
from versecraft.plans.common import table

SIMILAR = 10


def distinct_songs(corpus: DataFrame) -> DataFrame:
    """Each different text once, as the row with the smallest row_no that has it."""
    return corpus.where("lyrics IS NOT NULL").groupBy("lyrics").agg(
        F.min_by(F.struct("row_no", "artist_name", "track_name"), "row_no").alias("s")
    ).select("s.*", "lyrics")


def similar_songs(spark: SparkSession, data_dir: str, k: int = SIMILAR) -> DataFrame:
    """For each different song text, the songs whose words are most like its own, by the cosine of their vectors."""
    songs = distinct_songs(table(spark, data_dir, "base_corpus")).checkpoint()
    stems = prepare_stems(songs.select("row_no", "lyrics"), "lyrics", "stems")
    vectors = embed_tokens(stems, "stems", table(spark, data_dir, "word_vectors"), key_col="row_no", out_col="vector")
    near = nearest_rows(vectors, k, id_col="row_no")
    names = songs.select(F.col("row_no").alias("similar_id"), "artist_name", "track_name")
    return near.join(names, "similar_id").select(
        F.col("id").alias("row_no"), "rank", F.col("similar_id").alias("similar_row_no"), "artist_name", "track_name", "similarity"
    )
