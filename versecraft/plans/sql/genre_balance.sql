-- Rows, rows with text and share of all rows per label id of the label set.
WITH enc AS (
  SELECT coalesce(g.label_id, (SELECT label_id FROM genre_labels WHERE genre = 'unknown')) AS label_id, b.lyrics
  FROM base_corpus b LEFT JOIN genre_labels g ON b.genre = g.genre
), counts AS (
  SELECT label_id, count(*) AS n_rows, count(lyrics) AS with_text FROM enc GROUP BY label_id
)
SELECT l.label_id, l.genre,
       CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(c.with_text, 0) AS BIGINT) AS with_text,
       coalesce(c.n_rows, 0) / (SELECT count(*) FROM base_corpus)::DOUBLE AS share
FROM genre_labels l LEFT JOIN counts c ON l.label_id = c.label_id
