"""Jobs that run one text or corpus step over a whole table.

They expose each stage of corpus building and text preparation on its own, so a
data team can inspect and test a stage in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versecraft.functions import text as T
from versecraft.operators.corpus import conform
from versecraft.operators.dedup import keep_first
from versecraft.operators.embed import embed_tokens
from versecraft.operators.prepare import (
    cleanse_texts,
    english_stop_words,
    prepare_stems,
    remove_stop_words as _remove_stop_words,
    tokenize_texts,
)
from versecraft.plans.common import corpus_stems, label_set, table


def strip_header_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lookups without the header line that precedes the song text."""
    return table(spark, data_dir, "lyric_texts").select("lookup_id", T.strip_header("lyrics").alias("text"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lookups with every run of Unicode white space turned into one space."""
    return table(spark, data_dir, "lyric_texts").select(
        "lookup_id", T.collapse_whitespace("lyrics").alias("text")
    )


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus texts with every non-ASCII character deleted."""
    return table(spark, data_dir, "base_corpus").select("row_no", T.strip_non_ascii("lyrics").alias("text"))


def strip_bracket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus texts without section tags such as ``[Chorus]``."""
    return table(spark, data_dir, "base_corpus").select(
        "row_no", T.strip_bracket_tags("lyrics").alias("text")
    )


def encode_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label id of every corpus row's genre; unmatched and NULL genres get the unknown id."""
    labels = label_set(spark, data_dir)
    return table(spark, data_dir, "base_corpus").select(
        "row_no", "genre", labels.encode("genre").alias("label_id")
    )


def conform_corpus_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base corpus cut to the corpus columns in fixed order and types."""
    return conform(table(spark, data_dir, "base_corpus"), keep=["row_no"])


def dedup_lyrics_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First corpus row (by row_no) of each exact text; NULL texts form one group."""
    return keep_first(table(spark, data_dir, "base_corpus"), ["lyrics"], ["row_no"])


def dedup_titles_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then the first row of each exact title among the text-dedup survivors."""
    return keep_first(dedup_lyrics_keep_first(spark, data_dir), ["track_name"], ["row_no"])


def cleanse_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed text of every corpus row with text (spaces trimmed, non-word characters deleted)."""
    rows = table(spark, data_dir, "base_corpus").select("row_no", "lyrics")
    return cleanse_texts(rows, "lyrics", "cleaned").select("row_no", "cleaned")


def tokenize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens of every cleansed corpus text, split at each white-space character."""
    rows = table(spark, data_dir, "base_corpus").select("row_no", "lyrics")
    return tokenize_texts(cleanse_texts(rows), "cleaned", "tokens").select("row_no", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every corpus text without English stop words, order and repeats kept."""
    rows = table(spark, data_dir, "base_corpus").select("row_no", "lyrics")
    toks = tokenize_texts(cleanse_texts(rows), "cleaned", "tokens")
    return _remove_stop_words(toks, "tokens", "filtered", english_stop_words()).select("row_no", "filtered")


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter2 stems of the stop-word-free tokens of every corpus text."""
    rows = table(spark, data_dir, "base_corpus").select("row_no", "lyrics")
    return prepare_stems(rows, "lyrics", "stems").select("row_no", "stems")


def lyrics_to_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's whole text preparation: cleanse, tokenize, drop stop words, stem."""
    return corpus_stems(spark, data_dir).select("row_no", "label_id", "stems")


def embed_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document vector of every corpus text from the stored word-vector table."""
    stems = corpus_stems(spark, data_dir)
    vectors = table(spark, data_dir, "word_vectors")
    out = embed_tokens(stems, "stems", vectors, key_col="_row", carry=["row_no"])
    return out.select("row_no", "n_tokens", "n_known", "vector")
