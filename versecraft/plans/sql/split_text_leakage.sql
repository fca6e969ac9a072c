-- Per label, held-out rows whose exact text also occurs among training rows.
WITH rows AS (
  SELECT b.row_no, b.lyrics,
         coalesce(g.label_id, (SELECT label_id FROM genre_labels WHERE genre = 'unknown')) AS label_id,
         ('0x' || substr(md5('42:split:' || CAST(b.row_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS is_train
  FROM base_corpus b LEFT JOIN genre_labels g ON b.genre = g.genre
  WHERE b.lyrics IS NOT NULL
), train_texts AS (SELECT DISTINCT lyrics FROM rows WHERE is_train)
SELECT label_id, count(*) AS test_rows,
       count(*) FILTER (WHERE lyrics IN (SELECT lyrics FROM train_texts)) AS leaked_rows,
       count(*) FILTER (WHERE lyrics IN (SELECT lyrics FROM train_texts)) / count(*)::DOUBLE AS leaked_share
FROM rows WHERE NOT is_train GROUP BY label_id
