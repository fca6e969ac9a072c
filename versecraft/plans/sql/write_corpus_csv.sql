-- The corpus columns of every base row after a CSV round trip: empty strings read back as NULL.
SELECT nullif(artist_name, '') AS artist_name, nullif(track_name, '') AS track_name,
       CAST(release_date AS BIGINT) AS release_date, nullif(genre, '') AS genre, nullif(lyrics, '') AS lyrics
FROM base_corpus
