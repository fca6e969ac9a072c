"""Declared schemas of the tables the jobs read, and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across files,
and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "search_pages": (
        "page_id BIGINT, run_id BIGINT, query_genre STRING, page_offset INT, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    "lyric_texts": (
        "lookup_id BIGINT, artist_name STRING, track_name STRING, lyrics STRING, "
        "fetched_at TIMESTAMP"
    ),
    "lyric_pages": "fetch_id BIGINT, url STRING, status INT, html STRING, fetched_at TIMESTAMP",
    "base_corpus": (
        "row_no BIGINT, artist_name STRING, track_name STRING, release_date BIGINT, "
        "genre STRING, lyrics STRING, topic STRING, energy DOUBLE"
    ),
    "score_requests": (
        "request_id BIGINT, received_at TIMESTAMP, ingested_at TIMESTAMP, channel STRING, "
        "lyrics STRING"
    ),
    "request_labels": "review_id BIGINT, request_id BIGINT, genre STRING, reviewed_at TIMESTAMP",
    "genre_labels": "label_id INT, genre STRING",
    "word_vectors": "word STRING, vector ARRAY<FLOAT>",
    "model_weights": "label_id INT, intercept DOUBLE, coefficients ARRAY<DOUBLE>",
}

# The five columns of a labelled corpus file, in file order.
CORPUS_SCHEMA = (
    "artist_name STRING, track_name STRING, release_date BIGINT, genre STRING, lyrics STRING"
)
CORPUS_COLUMNS = ["artist_name", "track_name", "release_date", "genre", "lyrics"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
