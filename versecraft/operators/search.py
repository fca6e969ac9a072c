"""Landed catalogue search pages: validation, flattening, first hits.

A page body is JSON ``{"tracks": {"items": [...]}}``.  Bodies are parsed once into
Spark's VARIANT type; a body that is not JSON parses to NULL, and an ``items``
value that is not an array reads as NULL, which gives the page-level reasons.
Fields are taken only when they hold the JSON type the corpus expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLS = ["page_id", "run_id", "query_genre", "page_offset"]


def _json_string(v: Column, path: str) -> Column:
    """String at ``path``, or NULL when absent or of another JSON type."""
    raw = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def parse_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``items`` (array of VARIANT) and ``page_reason`` (NULL for a valid page)."""
    v = F.try_parse_json(F.col(body_col))
    items = F.try_variant_get(v, "$.tracks.items", "array<variant>")
    return (
        pages.withColumn("_json", v)
        .withColumn("items", items)
        .withColumn(
            "page_reason",
            F.when(F.col(body_col).isNull(), F.lit("missing_body"))
            .when(F.col("_json").isNull(), F.lit("bad_json"))
            .when(F.col("items").isNull(), F.lit("no_items")),
        )
        .drop("_json")
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``position`` and ``item``."""
    return parsed.select("*", F.posexplode("items").alias("position", "item")).drop("items")


def hit_fields(item: str = "item") -> list[Column]:
    """Typed fields of one search hit."""
    v = F.col(item)
    artists = F.try_variant_get(v, "$.artists", "array<variant>")
    return [
        _json_string(v, "$.id").alias("track_id"),
        _json_string(v, "$.name").alias("track_name"),
        F.when(F.size(artists) > 0, _json_string(F.get(artists, 0), "$.name")).alias("artist_name"),
        F.coalesce(F.size(artists), F.lit(0)).cast("int").alias("artist_count"),
        _json_string(v, "$.album.release_date").alias("release_date"),
    ]


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """One row per search hit of every valid page, refetched copies included."""
    return flatten_parsed(parse_pages(pages))


def flatten_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`flatten_search_pages` from pages already passed through :func:`parse_pages`."""
    hits = explode_items(parsed.filter(F.col("page_reason").isNull()))
    return hits.select(
        *PAGE_COLS,
        F.col("position").cast("int").alias("position"),
        (F.col("page_offset") + F.col("position")).cast("int").alias("hit_rank"),
        *hit_fields(),
    )


def invalid_hits(pages: DataFrame) -> DataFrame:
    """Rejected pages and items of raw landed pages (see :func:`invalid_parsed`)."""
    return invalid_parsed(parse_pages(pages))


def invalid_parsed(parsed: DataFrame) -> DataFrame:
    """Rejected pages (position NULL) and rejected items of valid pages, with a reason,
    from pages already passed through :func:`parse_pages`.

    Page reasons: ``missing_body``, ``bad_json``, ``no_items``.  Item reasons:
    ``no_title`` when the name is missing or NULL, else ``no_artist`` when the
    artists list is missing, empty or its first element has no name.
    """
    bad_pages = parsed.filter(F.col("page_reason").isNotNull()).select(
        "page_id", "run_id", F.lit(None).cast("int").alias("position"),
        F.col("page_reason").alias("reason"),
    )
    items = explode_items(parsed.filter(F.col("page_reason").isNull())).select(
        "page_id", "run_id", F.col("position").cast("int").alias("position"), *hit_fields()
    )
    bad_items = items.select(
        "page_id",
        "run_id",
        "position",
        F.when(F.col("track_name").isNull(), F.lit("no_title"))
        .when(F.col("artist_name").isNull(), F.lit("no_artist"))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return bad_pages.unionByName(bad_items)


def first_hits(pages: DataFrame, n: int = 200) -> DataFrame:
    """First hits of raw landed pages (see :func:`first_hits_parsed`)."""
    return first_hits_parsed(parse_pages(pages), n)


def first_hits_parsed(parsed: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` hits of each search run, each page offset counted once.

    Per (run_id, page_offset) the valid copy fetched first wins (ties to the
    smaller page_id); offsets without a valid copy add nothing.  The winner is
    picked by a grouped ``min_by`` so refetch storms combine map-side.
    """
    valid = parsed.filter(F.col("page_reason").isNull())
    chosen = valid.groupBy("run_id", "page_offset").agg(
        F.min_by(
            F.struct("page_id", "query_genre", "items"), F.struct("fetched_at", "page_id")
        ).alias("p")
    )
    hits = chosen.select(
        "run_id",
        "page_offset",
        F.col("p.page_id").alias("page_id"),
        F.col("p.query_genre").alias("query_genre"),
        F.posexplode("p.items").alias("position", "item"),
    ).withColumn("hit_rank", (F.col("page_offset") + F.col("position")).cast("int"))
    return hits.filter(F.col("hit_rank") < n).select(
        "run_id", "hit_rank", "page_id", "query_genre", *hit_fields(), "page_offset",
        F.col("position").cast("int").alias("position"),
    )
