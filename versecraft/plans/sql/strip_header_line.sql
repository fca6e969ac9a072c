-- Drop the first line and the line feeds right after it.
SELECT lookup_id, regexp_replace(lyrics, '^[^\n]*\n+', '') AS text FROM lyric_texts
