"""Nearest vectors and similar songs, against comparing all pairs."""

import numpy as np
import pytest

from versecraft.operators.neighbours import nearest_rows
from versecraft.plans import similarity
from versecraft.plans.common import table
from versecraft.plans.text_steps import embed_lyrics


def share_as_near(near, vectors, k):
    """Share of the named rows at least as near as the true k-th, after checking each row's answer."""
    ids = list(vectors)
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors.values()])
    cosine = unit @ unit.T
    at = {i: n for n, i in enumerate(ids)}
    good = 0
    by_id = {}
    for r in near:
        assert r.similarity == pytest.approx(cosine[at[r.id], at[r.similar_id]], abs=1e-6)
        by_id.setdefault(r.id, []).append(r)
    for i in ids:
        rows = sorted(by_id[i], key=lambda r: r["rank"])
        others = np.sort(np.delete(cosine[at[i]], at[i]))[::-1][:k]
        assert [r["rank"] for r in rows] == list(range(1, len(others) + 1))
        assert len({r.similar_id for r in rows} - {i}) == len(rows)
        assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))
        good += sum(r.similarity >= others[-1] - 1e-6 for r in rows)
    return good / len(near)


def test_most_neighbours_are_found_in_a_few_lists(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    vectors = {i: (centres[i % 12] + rng.normal(size=32)).tolist() for i in range(3000)}
    vectors |= {i: vectors[0] for i in range(3000, 3400)}  # many equal vectors
    rows = spark.createDataFrame([*vectors.items(), (9000, None), (9001, [0.0] * 32)], "id BIGINT, vector ARRAY<DOUBLE>")
    near = nearest_rows(rows, 10, list_length=50).collect()
    assert len(near) == 34_000 and share_as_near(near, vectors, 10) >= 0.9


def test_few_or_no_other_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0])], "id BIGINT, vector ARRAY<DOUBLE>")
    assert share_as_near(nearest_rows(rows, 10).collect(), {r.id: r.vector for r in rows.collect()}, 10) == 1
    assert nearest_rows(rows.where("id = 1"), 10).count() == 0
    assert nearest_rows(rows.limit(0), 10).count() == 0


def test_similar_songs(spark, sf001):
    corpus = sorted(table(spark, sf001, "base_corpus").where("lyrics IS NOT NULL").collect(), key=lambda r: -r.row_no)
    first = {r.lyrics: r for r in corpus}
    songs = {r.row_no: r for r in first.values()}
    vectors = {r.row_no: r.vector for r in embed_lyrics(spark, sf001).collect() if r.row_no in songs and any(r.vector)}
    got = similarity.similar_songs(spark, sf001).withColumnsRenamed({"row_no": "id", "similar_row_no": "similar_id"}).collect()
    assert share_as_near(got, vectors, 10) >= 0.9
    assert all((r.artist_name, r.track_name) == (songs[r.similar_id].artist_name, songs[r.similar_id].track_name) for r in got)
