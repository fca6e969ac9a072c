"""Text preparation of the classifier: cleanse, tokenize, drop stop words, stem.

Each step adds one column and keeps every input column, so results can be joined
back to their rows.  Only stemming leaves the JVM (an Arrow-batched UDF).
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versecraft.functions import text as T
from versecraft.functions.stem import stem_tokens
from versecraft.session import ship_package


def english_stop_words() -> list[str]:
    """The default English stop-word list that ships with Spark MLlib (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def cleanse_texts(df: DataFrame, text_col: str = "lyrics", out_col: str = "cleaned") -> DataFrame:
    """Add the cleansed text and drop rows without text."""
    return df.filter(F.col(text_col).isNotNull()).withColumn(out_col, T.cleanse(text_col))


def tokenize_texts(df: DataFrame, in_col: str = "cleaned", out_col: str = "tokens") -> DataFrame:
    return df.withColumn(out_col, T.tokenize(in_col))


def remove_stop_words(
    df: DataFrame, in_col: str = "tokens", out_col: str = "filtered", words: list[str] | None = None
) -> DataFrame:
    return df.withColumn(out_col, T.remove_words(in_col, words or english_stop_words()))


def stem_texts(df: DataFrame, in_col: str = "filtered", out_col: str = "stems") -> DataFrame:
    ship_package(df.sparkSession)
    return df.withColumn(out_col, stem_tokens(in_col))


def prepare_stems(
    df: DataFrame,
    text_col: str = "lyrics",
    out_col: str = "stems",
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Cleanse -> tokenize -> remove stop words -> stem, dropping rows without text."""
    ship_package(df.sparkSession)
    out = cleanse_texts(df, text_col, "_cleaned")
    out = tokenize_texts(out, "_cleaned", "_tokens")
    out = remove_stop_words(out, "_tokens", "_filtered", stop_words)
    out = stem_texts(out, "_filtered", out_col)
    return out.drop("_cleaned", "_tokens", "_filtered")
