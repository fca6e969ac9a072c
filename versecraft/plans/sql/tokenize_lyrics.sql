-- Lower-case cleansed texts split at each ASCII white-space character; trailing empty tokens dropped.
WITH cleansed AS (SELECT row_no, regexp_replace(regexp_replace(trim(lyrics, ' '), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]{2,}', ' ', 'g') AS cleaned FROM base_corpus WHERE lyrics IS NOT NULL)
SELECT row_no, CASE WHEN lower(cleaned) = '' THEN ['']
     WHEN regexp_replace(lower(cleaned), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(cleaned), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens FROM cleansed
