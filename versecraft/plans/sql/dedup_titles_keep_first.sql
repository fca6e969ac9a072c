-- First row by row_no of each exact title among the first rows of each text.
WITH by_text AS (
  SELECT * FROM base_corpus QUALIFY row_number() OVER (PARTITION BY lyrics ORDER BY row_no) = 1
)
SELECT row_no, artist_name, track_name, release_date, genre, lyrics, topic, energy
FROM by_text
QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY row_no) = 1
