-- Songs whose distinct corpus rows carry two or more label ids.
WITH rows AS (
  SELECT DISTINCT b.artist_name, b.track_name, b.row_no,
         coalesce(g.label_id, (SELECT label_id FROM genre_labels WHERE genre = 'unknown')) AS label_id
  FROM base_corpus b LEFT JOIN genre_labels g ON b.genre = g.genre
  WHERE b.artist_name IS NOT NULL AND b.track_name IS NOT NULL
)
SELECT artist_name, track_name, list_sort(list(DISTINCT label_id))::INTEGER[] AS label_ids,
       count(DISTINCT row_no) AS n_rows
FROM rows GROUP BY artist_name, track_name
HAVING count(DISTINCT label_id) >= 2
