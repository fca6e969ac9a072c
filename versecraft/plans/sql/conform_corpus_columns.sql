-- The base corpus cut to row_no and the five corpus columns.
SELECT row_no, artist_name, track_name, CAST(release_date AS BIGINT) AS release_date, genre, lyrics FROM base_corpus
