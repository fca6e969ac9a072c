-- Every row of each group of equal texts, with the group's smallest row number.
SELECT DISTINCT min(row_no) OVER (PARTITION BY lyrics) AS first_row_no, row_no
FROM base_corpus
WHERE lyrics IN (SELECT lyrics FROM base_corpus GROUP BY lyrics HAVING count(DISTINCT row_no) > 1)
