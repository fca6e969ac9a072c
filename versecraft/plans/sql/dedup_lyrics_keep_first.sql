-- First row by row_no of each exact text; NULL texts form one group.
SELECT row_no, artist_name, track_name, release_date, genre, lyrics, topic, energy
FROM base_corpus
QUALIFY row_number() OVER (PARTITION BY lyrics ORDER BY row_no) = 1
