"""Corpus collection: landed search pages and text lookups -> new labelled tracks.

The flow of one collection run, as lazy Spark plans:

    search pages -> validate / quarantine -> first 200 hits per run
      -> attach the latest text lookup by (first artist, title)
      -> strip the header line, collapse white space       (collect_genre_tracks)
      -> release year, drop incomplete rows, dedup text then title,
         strip non-ASCII and bracket tags                 (clean_collected_tracks)
      -> append after the base corpus                      (build_training_corpus)
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versecraft.functions import text as T
from versecraft.functions.dates import release_year
from versecraft.operators.corpus import conform, drop_missing, merge_corpora
from versecraft.operators.dedup import keep_first
from versecraft.operators.lookups import attach_lookup_text, latest_lookups
from versecraft.operators.misspelt import match_misspelt
from versecraft.operators.pages import PAGE_BASE, attach_page_text, extract_page_text
from versecraft.operators.search import (
    first_hits,
    first_hits_parsed,
    flatten_parsed,
    flatten_search_pages as _flatten,
    invalid_parsed,
    parse_pages,
)
from versecraft.plans.common import table
from versecraft.session import job_dir
from versecraft.sources.lookup_store import merge_lookups

HITS_PER_RUN = 200


def flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per search hit of every valid landed page."""
    return _flatten(table(spark, data_dir, "search_pages"))


def quarantine_invalid_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected pages and items with their reason, written beside the accepted hits."""
    out = job_dir(spark, data_dir, "collection")
    parsed = parse_pages(table(spark, data_dir, "search_pages")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flatten_parsed(parsed).write.mode("overwrite").parquet(f"{out}/hits")
        invalid_parsed(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/quarantine")


def first_hits_per_search(spark: SparkSession, data_dir: str, n: int = HITS_PER_RUN) -> DataFrame:
    """The first ``n`` hits of each search run, one page copy per offset."""
    hits = first_hits(table(spark, data_dir, "search_pages"), n)
    return hits.select(
        "run_id", "hit_rank", "page_id", "query_genre", "track_id", "track_name", "artist_name",
        "release_date",
    )


def parse_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every search hit's date, NULL when the date is not a real date."""
    hits = flatten_search_pages(spark, data_dir)
    return hits.select("page_id", "position", "release_date", release_year("release_date").alias("release_year"))


def latest_lookup_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current text lookup per exact (artist, title), merged into the stored lookup table."""
    store = job_dir(spark, data_dir, "lookup_store")
    return merge_lookups(spark, store, table(spark, data_dir, "lyric_texts"))


def attach_lookup_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hits with the current lookup of their exact first artist and title; misses dropped."""
    hits = first_hits(table(spark, data_dir, "search_pages"))
    joined = attach_lookup_text(hits, latest_lookups(table(spark, data_dir, "lyric_texts")))
    return joined.select("run_id", "hit_rank", "track_id", "artist_name", "track_name", "lookup_id", "lyrics")


def match_misspelt_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks without an exact lookup, with the text of the closest one spelt a little differently."""
    names = ["artist_name", "track_name"]
    texts = latest_lookups(table(spark, data_dir, "lyric_texts")).where("lyrics IS NOT NULL")
    tracks = first_hits(table(spark, data_dir, "search_pages")).select(*names).dropna().distinct()
    found = match_misspelt(tracks.join(texts, names, "left_anti"), texts)
    return found.join(texts.select("lookup_id", "lyrics"), "lookup_id").select(*names, "lookup_id", "distance", "lyrics")


def build_lyrics_page_url(spark: SparkSession, data_dir: str, base: str = PAGE_BASE) -> DataFrame:
    """Lyrics-page address of every hit with a first artist and a title."""
    hits = flatten_search_pages(spark, data_dir).filter(
        F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    )
    return hits.select("page_id", "position", T.page_url(base, "artist_name", "track_name").alias("url"))


def extract_page_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song text of every stored page by the ordered container selectors, with the selector used."""
    pages = extract_page_text(table(spark, data_dir, "lyric_pages"))
    return pages.select("fetch_id", "url", "text", "selector")


def attach_scraped_lyrics(spark: SparkSession, data_dir: str, base: str = PAGE_BASE) -> DataFrame:
    """First hits left-joined to the text of their latest stored page by built address."""
    hits = first_hits(table(spark, data_dir, "search_pages"))
    joined = attach_page_text(hits, table(spark, data_dir, "lyric_pages"), base)
    return joined.select("run_id", "hit_rank", "url", "fetch_id", "page_text")


def collected_tracks(search_pages: DataFrame, lyric_texts: DataFrame, n: int = HITS_PER_RUN) -> DataFrame:
    """Raw collected tracks: first hits with a looked-up text, header stripped, spaces collapsed."""
    return collected_from_parsed(parse_pages(search_pages), lyric_texts, n)


def collected_from_parsed(parsed: DataFrame, lyric_texts: DataFrame, n: int = HITS_PER_RUN) -> DataFrame:
    """:func:`collected_tracks` from pages already passed through ``parse_pages``."""
    hits = first_hits_parsed(parsed, n)
    joined = attach_lookup_text(hits, latest_lookups(lyric_texts)).filter(F.col("lyrics").isNotNull())
    return joined.select(
        "run_id", "hit_rank", "track_id", "artist_name", "track_name", "release_date",
        F.col("query_genre").alias("genre"),
        T.collapse_whitespace(T.strip_header("lyrics")).alias("lyrics"),
    )


def complete_tracks(collected: DataFrame) -> DataFrame:
    """Collected tracks with a release year and a text (empty texts stay)."""
    return drop_missing(collected.withColumn("release_year", release_year("release_date")), ["release_year", "lyrics"])


def cleaned_tracks(collected: DataFrame) -> DataFrame:
    """Keep-first dedup by exact text, then by exact title, in (run_id, hit_rank) order; scrub text."""
    rows = complete_tracks(collected).select(
        "run_id", "hit_rank", "artist_name", "track_name", "release_year", "genre", "lyrics"
    )
    order = ["run_id", "hit_rank"]
    once = keep_first(keep_first(rows, ["lyrics"], order), ["track_name"], order)
    return once.withColumn("lyrics", T.strip_bracket_tags(T.strip_non_ascii("lyrics")))


def collect_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw collected tracks; rejected pages and items are written to the quarantine table."""
    out = job_dir(spark, data_dir, "collection")
    parsed = parse_pages(table(spark, data_dir, "search_pages")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid_parsed(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        tracks = collected_from_parsed(parsed, table(spark, data_dir, "lyric_texts"))
        tracks.write.mode("overwrite").parquet(f"{out}/collected")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/collected")


def drop_incomplete_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected tracks that have a release year and a text (empty texts kept)."""
    tracks = collected_tracks(table(spark, data_dir, "search_pages"), table(spark, data_dir, "lyric_texts"))
    return complete_tracks(tracks).select("run_id", "hit_rank", "release_year", "lyrics")


def clean_collected_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new labelled set, written over any earlier one and read back."""
    tracks = collected_tracks(table(spark, data_dir, "search_pages"), table(spark, data_dir, "lyric_texts"))
    out = job_dir(spark, data_dir, "collection", "new_tracks")
    cleaned_tracks(tracks).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merged_corpus(base: DataFrame, new: DataFrame) -> DataFrame:
    """Base rows (unchanged) then new rows, tagged with their source; no cross-side dedup."""
    base_side = conform(base, keep=["row_no"]).select(
        F.lit("base").alias("source"), "row_no",
        F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("int").alias("hit_rank"),
        "artist_name", "track_name", "release_date", "genre", "lyrics",
    )
    new_side = new.select(
        F.lit("new").alias("source"), F.lit(None).cast("bigint").alias("row_no"),
        "run_id", "hit_rank", "artist_name", "track_name",
        F.col("release_year").cast("bigint").alias("release_date"), "genre", "lyrics",
    )
    return merge_corpora(base_side, new_side)


def build_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole corpus build: quarantine, new labelled set, merged corpus written and read back.

    The columns give the corpus order: base rows by row_no, then new rows by
    (run_id, hit_rank).  ``corpus_files`` writes a corpus as CSV.
    """
    out = job_dir(spark, data_dir, "corpus_build")
    parsed = parse_pages(table(spark, data_dir, "search_pages")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid_parsed(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
        new = cleaned_tracks(collected_from_parsed(parsed, table(spark, data_dir, "lyric_texts")))
        new.write.mode("overwrite").parquet(f"{out}/new_tracks")
    finally:
        parsed.unpersist()
    merged = merged_corpus(table(spark, data_dir, "base_corpus"), spark.read.parquet(f"{out}/new_tracks"))
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def collection_yield_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search run, how many hits survive each stage of collection.

    Pages are parsed once and persisted; every stage count derives from them.
    """
    texts = table(spark, data_dir, "lyric_texts")
    parsed = parse_pages(table(spark, data_dir, "search_pages")).persist(StorageLevel.MEMORY_AND_DISK)
    per_run = parsed.groupBy("run_id").agg(
        F.min("query_genre").alias("query_genre"),
        F.count_distinct("page_offset").alias("pages"),
        F.count_distinct(F.when(F.col("page_reason").isNull(), F.col("page_offset"))).alias("valid_pages"),
    )
    hits = first_hits_parsed(parsed)
    hit_counts = hits.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull(), 1)).alias(
            "complete_hits"
        ),
    )
    collected = collected_from_parsed(parsed, texts)
    with_text = collected.groupBy("run_id").agg(F.count(F.lit(1)).alias("with_text"))
    kept = cleaned_tracks(collected).groupBy("run_id").agg(F.count(F.lit(1)).alias("kept"))
    out = per_run.join(hit_counts, "run_id", "left").join(with_text, "run_id", "left").join(kept, "run_id", "left")
    counts = ["pages", "valid_pages", "hits", "complete_hits", "with_text", "kept"]
    result = out.fillna(0, counts).select("run_id", "query_genre", *[F.col(c).cast("bigint") for c in counts])
    where = job_dir(spark, data_dir, "collection", "yield_by_run")
    try:
        result.write.mode("overwrite").parquet(where)
    finally:
        parsed.unpersist()
    return spark.read.parquet(where)


def best_lyrics(search_pages: DataFrame, lyric_texts: DataFrame, lyric_pages: DataFrame, n: int = HITS_PER_RUN) -> DataFrame:
    """Per complete first hit: the looked-up text, else the stored page's text, and its source.

    Lookup texts get their header line stripped; both sources get their white
    space collapsed.  Hits with neither keep a NULL text and source.
    """
    hits = first_hits(search_pages, n).filter(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull())
    looked = hits.join(latest_lookups(lyric_texts).select(
        "artist_name", "track_name", F.col("lyrics").alias("lookup_text")
    ), ["artist_name", "track_name"], "left")
    paged = attach_page_text(looked, lyric_pages)
    lookup_text = T.collapse_whitespace(T.strip_header("lookup_text"))
    page_text = T.collapse_whitespace("page_text")
    return paged.select(
        "run_id", "hit_rank", "track_id", "artist_name", "track_name",
        F.when(F.col("lookup_text").isNotNull(), F.lit("lookup"))
        .when(F.col("page_text").isNotNull(), F.lit("page"))
        .alias("source"),
        F.coalesce(lookup_text, page_text).alias("lyrics"),
    )


def attach_best_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete first hit with its best available text: lookup first, stored page second."""
    return best_lyrics(
        table(spark, data_dir, "search_pages"), table(spark, data_dir, "lyric_texts"), table(spark, data_dir, "lyric_pages")
    )


def genre_share_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched genre and release decade, how many tracks were collected and how many
    survived cleaning, with their shares of the genre, to see periods that collection favours.
    """
    tracks = collected_tracks(table(spark, data_dir, "search_pages"), table(spark, data_dir, "lyric_texts")).checkpoint()
    both = tracks.select("genre", release_year("release_date").alias("year"), F.lit(False).alias("kept")).unionAll(
        cleaned_tracks(tracks).select("genre", "release_year", F.lit(True))
    )
    counts = both.groupBy("genre", (F.col("year") - F.col("year") % 10).alias("decade")).agg(
        F.count_if(~F.col("kept")).alias("collected"), F.count_if("kept").alias("kept")
    )
    genre = Window.partitionBy("genre")  # a row per decade
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(genre)).alias(f"{c}_share")
    return counts.select("genre", "decade", "collected", "kept", share("collected"), share("kept"))


def lyrics_fetch_worklist(spark: SparkSession, data_dir: str, base: str = PAGE_BASE) -> DataFrame:
    """Tracks among the first hits that have no text from a lookup or a stored page yet.

    Each comes with its page address, its number of hits, and when and how the last
    tries ended.  Only pages of tracks without a looked-up text are parsed.
    """
    pages = table(spark, data_dir, "lyric_pages")
    hits = first_hits(table(spark, data_dir, "search_pages"))
    tracks = hits.where("artist_name IS NOT NULL AND track_name IS NOT NULL").groupBy("artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("n_hits")
    )
    lookups = latest_lookups(table(spark, data_dir, "lyric_texts"))
    unknown = (
        tracks.join(lookups, ["artist_name", "track_name"], "left")
        .where("lyrics IS NULL")
        .select("artist_name", "track_name", "n_hits", F.col("fetched_at").alias("last_lookup_at"))
        .checkpoint()
    )
    urls = unknown.select(T.page_url(base, "artist_name", "track_name").alias("url"))
    asked = pages.join(urls, "url", "left_semi")
    last = asked.groupBy("url").agg(F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_page_status"))
    return attach_page_text(unknown, asked, base).where("page_text IS NULL").join(last, "url", "left").select(
        "artist_name", "track_name", "url", "n_hits", "last_lookup_at", "last_page_status"
    )
