-- Label id of each corpus row's genre by exact match; anything else gets the unknown id.
SELECT b.row_no, b.genre,
       CAST(coalesce(g.label_id, (SELECT label_id FROM genre_labels WHERE genre = 'unknown')) AS INTEGER) AS label_id
FROM base_corpus b LEFT JOIN genre_labels g ON b.genre = g.genre
