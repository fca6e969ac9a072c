-- The ten artists with the most corpus rows.
WITH enc AS (
  SELECT b.artist_name,
         coalesce(g.label_id, (SELECT label_id FROM genre_labels WHERE genre = 'unknown')) AS label_id
  FROM base_corpus b LEFT JOIN genre_labels g ON b.genre = g.genre
), per_artist AS (
  SELECT artist_name, count(*) AS n_rows, count(DISTINCT label_id) AS n_labels
  FROM enc WHERE artist_name IS NOT NULL GROUP BY artist_name
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, artist_name) AS INTEGER) AS rank, artist_name, n_rows,
       n_rows / (SELECT count(*) FROM base_corpus)::DOUBLE AS share, n_labels
FROM per_artist
QUALIFY rank <= 10
