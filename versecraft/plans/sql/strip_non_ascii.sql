-- Delete every character above U+007F.
SELECT row_no, regexp_replace(lyrics, '[^\x00-\x7F]+', '', 'g') AS text FROM base_corpus
