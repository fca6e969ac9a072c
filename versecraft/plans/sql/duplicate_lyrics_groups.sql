-- Texts held by two or more distinct corpus rows.
WITH rows AS (SELECT DISTINCT row_no, artist_name, genre, lyrics FROM base_corpus WHERE lyrics IS NOT NULL)
SELECT min(row_no) AS first_row_no, count(DISTINCT row_no) AS n_rows,
       count(DISTINCT artist_name) AS n_artists, count(DISTINCT genre) AS n_genres,
       list_sort(list(DISTINCT row_no)) AS row_nos
FROM rows GROUP BY lyrics HAVING count(DISTINCT row_no) >= 2
