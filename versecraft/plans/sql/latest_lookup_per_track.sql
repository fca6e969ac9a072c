-- The latest lookup per exact (artist, title), ties to the larger lookup id.
SELECT artist_name, track_name, lookup_id, lyrics, fetched_at,
       count(*) OVER (PARTITION BY artist_name, track_name) AS n_lookups
FROM lyric_texts
QUALIFY row_number() OVER (PARTITION BY artist_name, track_name ORDER BY fetched_at DESC, lookup_id DESC) = 1
