-- Side of each corpus row from the MD5 of '42:split:<row_no>'.
SELECT row_no,
       ('0x' || substr(md5('42:split:' || CAST(row_no AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.8 AS is_train
FROM base_corpus
