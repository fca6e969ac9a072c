"""Corpus profiles: class balance, token counts, vocabulary, duplicates, skew.

These are the numbers a team checks before training: how labels are balanced,
how long documents are, how big the vocabulary is, where texts repeat (train /
test leakage), where one song carries several labels, and how much one artist
dominates.  All are grouped aggregates with map-side combining; ranked outputs
use per-partition top-k before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versecraft.functions.dates import release_year
from versecraft.functions import text as T
from versecraft.operators.embed import embed_tokens
from versecraft.operators.prepare import cleanse_texts, english_stop_words, tokenize_texts
from versecraft.operators.search import first_hits
from versecraft.operators.split import is_train
from versecraft.plans.common import corpus_rows, corpus_stems, label_set, table


def distinct_per_key(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact number of distinct non-NULL ``value`` per ``keys``.

    Pairs are deduplicated first, shuffled by (keys, value), so a hot key's
    values spread over many tasks; the per-key count is then a partial
    aggregate.  ``count_distinct`` grouped by a hot key would send all of that
    key's distinct values to one task.
    """
    pairs = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _all_rows_count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def genre_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with text per label id, and each label's share of all rows."""
    labels = label_set(spark, data_dir)
    corpus = table(spark, data_dir, "base_corpus")
    counts = corpus.groupBy(labels.encode("genre").alias("label_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("lyrics").alias("with_text")
    )
    out = table(spark, data_dir, "genre_labels").join(counts, "label_id", "left").fillna(
        0, ["n_rows", "with_text"]
    )
    return out.select(
        "label_id", "genre", F.col("n_rows").cast("bigint"), F.col("with_text").cast("bigint"),
        (F.col("n_rows") / _all_rows_count(corpus)).alias("share"),
    )


def token_totals_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, non-empty tokens and distinct non-empty tokens per label, before stemming."""
    labels = label_set(spark, data_dir)
    rows = corpus_rows(spark, data_dir).select(
        "_row", labels.encode("genre").alias("label_id"), "lyrics"
    )
    toks = tokenize_texts(cleanse_texts(rows), "cleaned", "tokens")
    kept = T.remove_words("tokens", english_stop_words())
    words = F.filter(kept, lambda t: t != F.lit(""))
    # Each row emits one marker (word NULL) and its words; grouping by
    # (label, word) spreads a hot label's vocabulary over many tasks, and the
    # per-label totals are then partial aggregates over those groups.
    marks = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).alias("doc"))),
        F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(0).alias("doc"))),
    )
    per_word = (
        toks.select("label_id", F.explode(marks).alias("m"))
        .groupBy("label_id", F.col("m.word").alias("word"))
        .agg(F.sum("m.doc").alias("docs"), F.count(F.lit(1)).alias("n"))
    )
    agg = per_word.groupBy("label_id").agg(
        F.sum("docs").cast("bigint").alias("documents"),
        F.sum(F.when(F.col("word").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("tokens"),
        F.count("word").cast("bigint").alias("distinct_tokens"),
    )
    names = table(spark, data_dir, "genre_labels")
    return agg.join(names, "label_id", "left").select(
        "label_id", "genre", "documents", "tokens", "distinct_tokens"
    )


def top_stems_per_genre(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent stems of each label, with how many rows contain them."""
    stems = corpus_stems(spark, data_dir).select(
        "label_id", F.filter("stems", lambda t: t != F.lit("")).alias("stems")
    )
    # One generator per row emits each token once as an occurrence and each
    # distinct token once more as a document hit, so a single grouped
    # aggregate (combined map-side) gives both counts.
    marks = F.concat(
        F.transform("stems", lambda t: F.struct(t.alias("stem"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(
            F.array_distinct("stems"),
            lambda t: F.struct(t.alias("stem"), F.lit(0).alias("occ"), F.lit(1).alias("doc")),
        ),
    )
    per_stem = (
        stems.select("label_id", F.explode(marks).alias("m"))
        .groupBy("label_id", F.col("m.stem").alias("stem"))
        .agg(F.sum("m.occ").alias("occurrences"), F.sum("m.doc").alias("documents"))
    )
    w = Window.partitionBy("label_id").orderBy(F.desc("occurrences"), F.asc("stem"))
    ranked = per_stem.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "label_id", F.col("rank").cast("int"), "stem",
        F.col("occurrences").cast("bigint"), F.col("documents").cast("bigint"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty stems per label and overall (label NULL)."""
    stems = corpus_stems(spark, data_dir)
    tokens = stems.select("label_id", F.explode_outer("stems").alias("stem")).withColumn(
        "stem", F.when(F.col("stem") != F.lit(""), F.col("stem"))
    )
    return tokens.rollup("label_id").agg(
        F.approx_count_distinct("stem", rsd).cast("double").alias("distinct_stems_estimate")
    )


def token_count_quantiles_by_genre(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of prepared tokens per document, per label."""
    stems = corpus_stems(spark, data_dir)
    q = F.percentile_approx(F.size("stems"), [0.5, 0.9, 0.99], accuracy)
    agg = stems.groupBy("label_id").agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
    return agg.select(
        "label_id", "documents",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def groups_of_equal_texts(rows: DataFrame, text: Column) -> DataFrame:
    """Groups of rows (distinct row_no) whose ``text`` values are equal, two rows or more.

    A first pass groups 32-byte SHA-256 digests instead of whole texts to find
    candidate texts; only rows of candidates then go through the exact grouping
    by text, so the full corpus never shuffles its texts and the result stays
    exact under digest collisions.
    """
    keyed = rows.withColumn("_t", text).filter(F.col("_t").isNotNull()).withColumn("_d", F.sha2("_t", 256))
    candidates = (
        keyed.select("_d", "row_no").distinct()
        .groupBy("_d").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2).select("_d")
    )
    dup_rows = keyed.join(candidates, "_d", "left_semi").select(
        "_d", "_t", "row_no", "artist_name", "genre"
    ).distinct()
    key = ["_d", "_t"]
    # Copies share a row_no, so after the distinct step a plain count is the
    # number of distinct rows; artist and genre counts dedupe their pairs first.
    groups = (
        dup_rows.groupBy(*key).agg(
            F.min("row_no").alias("first_row_no"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("row_no")).alias("row_nos"),
        )
        .join(distinct_per_key(dup_rows, key, "artist_name", "n_artists"), key, "left")
        .join(distinct_per_key(dup_rows, key, "genre", "n_genres"), key, "left")
        .fillna(0, ["n_artists", "n_genres"])
    )
    return groups.filter(F.col("n_rows") >= 2).select(
        "first_row_no", "n_rows", "n_artists", "n_genres", "row_nos"
    )


def duplicate_lyrics_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by two or more distinct corpus rows (exact text: case, spaces, Unicode)."""
    return groups_of_equal_texts(table(spark, data_dir, "base_corpus"), F.col("lyrics"))


def normalized_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts equal after the classifier's cleansing and lower-casing, held by two or more rows.

    These near copies (differing only in case, punctuation, accents or spacing)
    look like one text to the model, so they leak across a train / test split
    just as exact copies do.
    """
    return groups_of_equal_texts(table(spark, data_dir, "base_corpus"), F.lower(T.cleanse("lyrics"))).drop("row_nos")


def duplicate_lyrics_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(first_row_no, row_no) for every corpus row whose exact text another row has too.

    Names the group by its smallest row_no, like ``duplicate_lyrics_groups``, but with a
    row per member, so a group of any size stays spread over tasks.
    """
    rows = table(spark, data_dir, "base_corpus").where("lyrics IS NOT NULL")
    rows = rows.select("row_no", F.sha2("lyrics", 256).alias("digest"), F.octet_length("lyrics").alias("size")).distinct()
    groups = rows.groupBy("digest", "size").agg(F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last"))
    groups = groups.where("first_row_no < last").drop("last")
    return rows.join(groups, ["digest", "size"]).select("first_row_no", "row_no")


def conflicting_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs (exact artist and title) whose rows carry two or more label ids.

    Copies share their row_no and label, so after the distinct step each row_no
    counts once and a plain count is the number of distinct rows.
    """
    labels = label_set(spark, data_dir)
    rows = table(spark, data_dir, "base_corpus").filter(
        F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    )
    distinct_rows = rows.select(
        "artist_name", "track_name", "row_no", labels.encode("genre").alias("label_id")
    ).distinct()
    songs = distinct_rows.groupBy("artist_name", "track_name").agg(
        F.sort_array(F.collect_set("label_id")).alias("label_ids"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return songs.filter(F.size("label_ids") >= 2).select(
        "artist_name", "track_name", "label_ids", "n_rows"
    )


def artist_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k artists with the most corpus rows, their share of all rows and label spread."""
    labels = label_set(spark, data_dir)
    corpus = table(spark, data_dir, "base_corpus")
    per_artist = (
        corpus.filter(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(labels.encode("genre")).alias("n_labels"),
        )
    )
    top = per_artist.orderBy(F.desc("n_rows"), F.asc("artist_name")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("artist_name"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "artist_name",
        F.col("n_rows").cast("bigint"),
        (F.col("n_rows") / _all_rows_count(corpus)).alias("share"),
        F.col("n_labels").cast("bigint"),
    )


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected hits and distinct tracks per searched genre and release year."""
    hits = first_hits(table(spark, data_dir, "search_pages")).withColumn(
        "release_year", release_year("release_date")
    )
    keys = ["query_genre", "release_year"]
    counts = hits.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))
    tracks = distinct_per_key(hits, keys, "track_id", "tracks")
    same_key = counts["query_genre"].eqNullSafe(tracks["query_genre"]) & counts["release_year"].eqNullSafe(
        tracks["release_year"]
    )
    return counts.join(tracks, same_key, "left").select(
        counts["query_genre"], counts["release_year"], "hits",
        F.coalesce(tracks["tracks"], F.lit(0)).cast("bigint").alias("tracks"),
    )


def out_of_vocabulary_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of prepared tokens the word-vector table does not know, per label."""
    stems = corpus_stems(spark, data_dir)
    vectors = table(spark, data_dir, "word_vectors")
    emb = embed_tokens(stems, "stems", vectors, key_col="_row", carry=["label_id"])
    agg = emb.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum(F.col("n_tokens") - F.col("n_known")).cast("bigint").alias("unknown_tokens"),
    )
    out = table(spark, data_dir, "genre_labels").join(agg, "label_id", "left").fillna(
        0, ["documents", "tokens", "unknown_tokens"]
    )
    return out.select(
        "label_id", "genre",
        F.col("documents").cast("bigint"), F.col("tokens").cast("bigint"),
        F.col("unknown_tokens").cast("bigint"),
        F.when(F.col("tokens") > 0, F.col("unknown_tokens") / F.col("tokens")).alias("oov_rate"),
    )


def word_vector_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 0) -> DataFrame:
    """Every prepared token (the empty one included) with its count, at or above min_count."""
    stems = corpus_stems(spark, data_dir)
    counts = stems.select(F.explode("stems").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.filter(F.col("occurrences") >= min_count)


def split_text_leakage(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Per label, held-out rows whose exact text also occurs on the training side.

    Repeated texts that straddle the split let a model score well by memory; this
    measures how much of the held-out accuracy could come from that.  Candidates
    are found by a 32-byte digest; only their texts are compared exactly.
    """
    labels = label_set(spark, data_dir)
    rows = (
        table(spark, data_dir, "base_corpus")
        .filter(F.col("lyrics").isNotNull())
        .select("row_no", labels.encode("genre").alias("label_id"), "lyrics", F.sha2("lyrics", 256).alias("_d"))
        .withColumn("_train", is_train("row_no", ratio, seed))
    )
    train = rows.filter("_train").select("_d", "lyrics")
    test = rows.filter(~F.col("_train"))
    candidates = test.join(train.select("_d").distinct(), "_d", "left_semi")
    train_texts = train.join(candidates.select("_d").distinct(), "_d", "left_semi").distinct()
    leaked = candidates.join(train_texts, ["_d", "lyrics"], "left_semi").select(
        "label_id", F.lit(1).alias("_leaked")
    )
    per_label = test.groupBy("label_id").agg(F.count(F.lit(1)).alias("test_rows"))
    leaks = leaked.groupBy("label_id").agg(F.count(F.lit(1)).alias("leaked_rows"))
    out = per_label.join(leaks, "label_id", "left").fillna(0, ["leaked_rows"])
    return out.select(
        "label_id",
        F.col("test_rows").cast("bigint"),
        F.col("leaked_rows").cast("bigint"),
        (F.col("leaked_rows") / F.col("test_rows")).alias("leaked_share"),
    )


def label_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of labels, how much of their stem vocabularies they share (Jaccard).

    Labels whose vocabularies overlap heavily are the ones word vectors cannot
    tell apart.  Each distinct stem is reduced to the set of labels using it
    (at most the label count), stems are counted per label set (at most
    2^labels sets), and only those few sets are expanded into label pairs, so
    no per-stem pairs are ever emitted.
    """
    stems = corpus_stems(spark, data_dir)
    pairs = stems.select("label_id", F.explode("stems").alias("stem")).filter(F.col("stem") != "").distinct()
    per_stem = pairs.groupBy("stem").agg(F.sort_array(F.collect_set("label_id")).alias("labels"))
    per_set = per_stem.groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    vocab = per_set.select(F.explode("labels").alias("label_id"), "n").groupBy("label_id").agg(
        F.sum("n").alias("stems")
    )
    shared = (
        per_set.select(
            F.explode(
                F.flatten(
                    F.transform(
                        "labels",
                        lambda a: F.transform(
                            F.filter("labels", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                        ),
                    )
                )
            ).alias("p"),
            "n",
        )
        .groupBy(F.col("p.a").alias("label_a"), F.col("p.b").alias("label_b"))
        .agg(F.sum("n").alias("shared_stems"))
    )
    va = vocab.select(F.col("label_id").alias("label_a"), F.col("stems").alias("stems_a"))
    vb = vocab.select(F.col("label_id").alias("label_b"), F.col("stems").alias("stems_b"))
    out = shared.join(va, "label_a").join(vb, "label_b")
    return out.select(
        "label_a", "label_b", F.col("stems_a").cast("bigint"), F.col("stems_b").cast("bigint"),
        F.col("shared_stems").cast("bigint"),
        (F.col("shared_stems") / (F.col("stems_a") + F.col("stems_b") - F.col("shared_stems"))).alias("jaccard"),
    )
