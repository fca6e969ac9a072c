-- Trim spaces, delete non-word characters, squeeze white-space runs; rows with text only.
SELECT row_no,
       regexp_replace(regexp_replace(trim(lyrics, ' '), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'),
                      '[ \t\n\x0B\f\r]{2,}', ' ', 'g') AS cleaned
FROM base_corpus WHERE lyrics IS NOT NULL
