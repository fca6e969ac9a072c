"""Reviews, explanations, label repair, the fetch list and retraining, against plain Python over the same tables."""

import os
from collections import Counter

import numpy as np
import pytest

from tests.conftest import duck
from versecraft.plans import collection, scoring
from versecraft.plans.common import table


@pytest.fixture(scope="module")
def reviewed(spark, sf001):
    """Scored requests by id, and the genre that the latest counting review gives each."""
    scored = {r.request_id: r for r in scoring.predict_genres(spark, sf001).where("status = 'ok'").collect()}
    known = {r.genre for r in table(spark, sf001, "genre_labels").collect()} - {"unknown"}
    named = sorted(table(spark, sf001, "request_labels").collect(), key=lambda r: (r.reviewed_at, r.review_id))
    return scored, {r.request_id: r.genre for r in named if r.genre in known and r.request_id in scored}


def test_fetch_list_holds_the_tracks_without_text(spark, sf001):
    hits = collection.first_hits_per_search(spark, sf001).where("artist_name IS NOT NULL AND track_name IS NOT NULL").collect()
    track = {(r.run_id, r.hit_rank): (r.artist_name, r.track_name) for r in hits}
    looked = {track[r.run_id, r.hit_rank] for r in collection.attach_lookup_lyrics(spark, sf001).where("lyrics IS NOT NULL").collect()}
    paged = {track[r.run_id, r.hit_rank] for r in collection.attach_scraped_lyrics(spark, sf001).where("page_text IS NOT NULL").collect()}
    want = Counter(track[r.run_id, r.hit_rank] for r in hits)
    rows = collection.lyrics_fetch_worklist(spark, sf001).collect()
    assert {(r.artist_name, r.track_name): r.n_hits for r in rows} == {t: n for t, n in want.items() if t not in looked | paged}
    con = duck(sf001)
    for r in rows:
        status = con.execute("SELECT arg_max(status, (fetched_at, fetch_id)) FROM lyric_pages WHERE url = ?", [r.url]).fetchone()[0]
        last = con.execute("SELECT max(fetched_at) FROM lyric_texts WHERE artist_name = ? AND track_name = ?", [r.artist_name, r.track_name]).fetchone()[0]
        assert r.last_page_status == status and (r.last_lookup_at is None) == (last is None)
