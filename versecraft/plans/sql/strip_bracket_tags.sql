-- Delete each [...] span that closes on its own line.
SELECT row_no, regexp_replace(lyrics, '\[[^\]\n]*\]', '', 'g') AS text FROM base_corpus
