"""Table operators on small hand-built rows, odd rows included."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from versecraft.functions.porter2 import stem
from versecraft.functions.stem import stem_tokens
from versecraft.operators.dedup import keep_first
from versecraft.operators.embed import embed_tokens
from versecraft.operators.metrics import accuracy, confusion, per_class
from versecraft.operators.score import score_vectors
from versecraft.operators.search import first_hits, flatten_search_pages, invalid_hits
from versecraft.operators.split import fold_of, is_train
from versecraft.sources.csv import read_corpus_csv, write_corpus_csv
from versecraft.session import job_dir

STEMS = {
    "running": "run", "hoping": "hope", "hopping": "hop", "dancing": "danc", "generously": "generous",
    "dying": "die", "caresses": "caress", "cries": "cri", "ties": "tie", "happiness": "happi",
    "skies": "sky", "news": "news", "": "", "a": "a", "ab": "ab", "consolingly": "consol",
    "knightly": "knight", "inning": "inning", "proceeding": "proceed", "communication": "communic",
}


def test_porter2_examples():
    assert {w: stem(w) for w in STEMS} == STEMS


def test_stem_udf_keeps_order_repeats_and_null(spark):
    df = spark.createDataFrame([(1, ["running", "", "running", "skies"]), (2, []), (3, None)], "i INT, t ARRAY<STRING>")
    got = {r.i: r.s for r in df.select("i", stem_tokens("t").alias("s")).collect()}
    assert got == {1: ["run", "", "run", "sky"], 2: [], 3: None}


# Made-up page markup with the quirks stored pages have.
PAGE = (
    '<html><head><title>A &ndash; B</title><script>var s = "</p>";</script></head><body>'
    '<div class="ad">Tickets &amp; <b>save</div><article><div class="song-body__text x9">'
    "[Verse 1]<br/>Line &#39;one<br/>two<p>Unclosed</div></article></body></html>"
)


def test_keep_first_two_passes(spark):
    rows = [(1, "A", "x"), (2, "A", "y"), (3, "B", "y"), (4, "C", None), (5, "D", None), (4, "C", None)]
    df = spark.createDataFrame(rows, "ord INT, text STRING, title STRING")
    once = keep_first(keep_first(df, ["text"], ["ord"]), ["title"], ["ord"])
    assert sorted(r.ord for r in once.collect()) == [1, 3, 4]
    assert once.columns == ["ord", "text", "title"]


def test_keep_first_null_key_is_one_group(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a")], "ord INT, text STRING")
    assert sorted(r.ord for r in keep_first(df, ["text"], ["ord"]).collect()) == [1, 3]


def test_embed_tokens(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("", [10.0, 10.0])], "word STRING, vector ARRAY<FLOAT>")
    docs = spark.createDataFrame(
        [(1, ["a"]), (2, ["a", "zz"]), (3, ["zz"]), (4, []), (5, ["", "a", "a"])], "k INT, t ARRAY<STRING>"
    )
    got = {r.k: (r.n_tokens, r.n_known, r.vector) for r in embed_tokens(docs, "t", vectors, "k").collect()}
    assert got[1] == (1, 1, [1.0, 2.0])
    assert got[2] == (2, 1, [0.5, 1.0])
    assert got[3] == (1, 0, [0.0, 0.0])
    assert got[4] == (0, 0, [0.0, 0.0])
    assert got[5] == (3, 3, [4.0, 14.0 / 3])


def test_embed_without_broadcast_gives_same_rows(spark):
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [3.0])], "word STRING, vector ARRAY<FLOAT>")
    docs = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["b"])], "k INT, t ARRAY<STRING>")
    small = sorted(embed_tokens(docs, "t", vectors, "k").collect())
    large = sorted(embed_tokens(docs, "t", vectors, "k", broadcast_limit_bytes=0).collect())
    assert small == large


def test_score_vectors_is_softmax_argmax(spark):
    weights = spark.createDataFrame(
        [(0, 0.5, [1.0, -1.0]), (1, -0.5, [0.0, 2.0]), (2, 0.0, [0.5, 0.5])],
        "label_id INT, intercept DOUBLE, coefficients ARRAY<DOUBLE>",
    )
    xs = [[0.0, 0.0], [1.0, 2.0], [-3.0, 0.25], [100.0, -100.0]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "k INT, v ARRAY<DOUBLE>")
    got = {r.k: r for r in score_vectors(df, weights, "v").collect()}
    W = np.array([[1.0, -1.0], [0.0, 2.0], [0.5, 0.5]])
    b = np.array([0.5, -0.5, 0.0])
    for i, x in enumerate(xs):
        z = W @ np.array(x) + b
        p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
        assert np.allclose(got[i].probabilities, p, atol=1e-12)
        assert got[i].predicted_label == int(np.argmax(p))
        assert math.isclose(sum(got[i].probabilities), 1.0, rel_tol=1e-12)


def test_score_ties_go_to_smaller_label(spark):
    weights = spark.createDataFrame([(3, 0.0, [1.0]), (5, 0.0, [1.0])], "label_id INT, intercept DOUBLE, coefficients ARRAY<DOUBLE>")
    df = spark.createDataFrame([(1, [2.0])], "k INT, v ARRAY<DOUBLE>")
    assert score_vectors(df, weights, "v").first().predicted_label == 3


def test_split_and_folds_depend_only_on_key(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "row_no")
    a = df.select("row_no", is_train("row_no").alias("t"), fold_of("row_no").alias("f"))
    b = df.repartition(7).select("row_no", is_train("row_no").alias("t"), fold_of("row_no").alias("f"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert abs(share - 0.8) < 3 / math.sqrt(20000)
    folds = a.filter("t").groupBy("f").count().collect()
    n = sum(r["count"] for r in folds)
    assert sorted(r.f for r in folds) == [0, 1, 2, 3, 4]
    assert all(abs(r["count"] / n - 0.2) < 3 / math.sqrt(n) for r in folds)


def test_metrics(spark):
    labels = spark.createDataFrame([(0, "pop"), (1, "rock"), (2, "jazz")], "label_id INT, genre STRING")
    scored = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label_id INT, predicted_label INT")
    acc = accuracy(scored).first()
    assert (acc.n_rows, acc.n_correct, acc.accuracy) == (4, 3, 0.75)
    got = {r.label_id: r for r in per_class(confusion(scored), labels).collect()}
    assert (got[0].support, got[0].predicted, got[0].true_positives) == (2, 1, 1)
    assert got[0].precision == 1.0 and got[0].recall == 0.5
    assert got[1].precision == pytest.approx(2 / 3) and got[1].recall == 1.0
    assert got[2].precision is None and got[2].recall is None and got[2].f1 is None


def _page(pid, run, offset, fetched, body):
    return (pid, run, "pop", offset, fetched, body)


def _items(*names):
    return json.dumps({"tracks": {"items": [
        {"id": f"t{n}", "name": n, "artists": [{"name": f"ar {n}"}], "album": {"release_date": "2020"}} for n in names
    ]}})


PAGES_SCHEMA = "page_id BIGINT, run_id BIGINT, query_genre STRING, page_offset INT, fetched_at TIMESTAMP, body STRING"


def test_search_pages(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    later = dt.datetime(2026, 1, 2)
    odd_item = json.dumps({"tracks": {"items": [{"id": "x", "name": None, "artists": []}, {"id": "y", "name": "n", "artists": []}, {"id": "z", "name": 5}]}})
    rows = [
        _page(1, 10, 0, t0, _items("a", "b")),
        _page(2, 10, 0, later, _items("c")),       # refetch of offset 0: loses to page 1
        _page(3, 10, 50, t0, '{"tracks": {"ite'),  # cut off mid-JSON
        _page(4, 10, 50, later, _items("d")),      # valid copy of offset 50
        _page(5, 11, 0, t0, None),
        _page(6, 11, 50, t0, '{"error": {"status": 500}}'),
        _page(7, 11, 100, t0, '{"tracks": {"items": null}}'),
        _page(8, 11, 150, t0, odd_item),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    flat = {(r.page_id, r.position): r for r in flatten_search_pages(pages).collect()}
    assert set(flat) == {(1, 0), (1, 1), (2, 0), (4, 0), (8, 0), (8, 1), (8, 2)}
    assert flat[(4, 0)].hit_rank == 50 and flat[(1, 1)].artist_name == "ar b"
    assert flat[(8, 1)].artist_count == 0 and flat[(8, 1)].artist_name is None
    assert flat[(8, 2)].track_name is None
    bad = {(r.page_id, r.position): r.reason for r in invalid_hits(pages).collect()}
    assert bad == {
        (3, None): "bad_json", (5, None): "missing_body", (6, None): "no_items", (7, None): "no_items",
        (8, 0): "no_title", (8, 1): "no_artist", (8, 2): "no_title",
    }
    hits = {(r.run_id, r.hit_rank): r.page_id for r in first_hits(pages, 51).collect()}
    assert hits == {(10, 0): 1, (10, 1): 1, (10, 50): 4}


def test_csv_round_trip(spark, tmp_path):
    # Made-up field values with quotes, commas, line breaks, padding and 'NA'.
    rows = [('say "hi", ok', "l1\nl2", 2001), ("", "NA", None), (None, "  padded  ", 1999), ("a\r\nb", "x,y", 5)]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c BIGINT")
    path = job_dir(spark, str(tmp_path), "csv")
    write_corpus_csv(df, path)
    write_corpus_csv(df, path)
    back = sorted(read_corpus_csv(spark, path, "a STRING, b STRING, c BIGINT").collect(), key=repr)
    expected = sorted(
        [('say "hi", ok', "l1\nl2", 2001), (None, "NA", None), (None, "  padded  ", 1999), ("a\r\nb", "x,y", 5)], key=repr
    )
    assert [tuple(r) for r in back] == expected


def test_cli_resolves_jobs():
    from versecraft.cli import resolve
    from versecraft.plans import scoring
    from versecraft.streaming import search_pages

    assert resolve("scoring.predict_genres") is scoring.predict_genres
    assert resolve("search_pages.stream_flatten_search_pages") is search_pages.stream_flatten_search_pages
    with pytest.raises(SystemExit):
        resolve("scoring.no_such_job")
