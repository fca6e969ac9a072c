-- Fold of each training-side corpus row from the MD5 of '42:fold:<row_no>'.
SELECT row_no,
       CAST(floor(('0x' || substr(md5('42:fold:' || CAST(row_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 5) AS INTEGER) AS fold
FROM base_corpus
WHERE ('0x' || substr(md5('42:split:' || CAST(row_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8
