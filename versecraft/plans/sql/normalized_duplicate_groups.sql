-- Texts equal after cleansing (trim spaces, delete non-word characters, squeeze white space) and lower-casing.
WITH rows AS (
  SELECT DISTINCT row_no, artist_name, genre,
         lower(regexp_replace(regexp_replace(trim(lyrics, ' '), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'),
                              '[ \t\n\x0B\f\r]{2,}', ' ', 'g')) AS t
  FROM base_corpus WHERE lyrics IS NOT NULL
)
SELECT min(row_no) AS first_row_no, count(DISTINCT row_no) AS n_rows,
       count(DISTINCT artist_name) AS n_artists, count(DISTINCT genre) AS n_genres
FROM rows GROUP BY t HAVING count(DISTINCT row_no) >= 2
