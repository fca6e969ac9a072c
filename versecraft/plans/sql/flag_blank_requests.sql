-- 'blank' when the text is NULL, empty or only Unicode white space.
SELECT request_id, ingested_at,
       CASE WHEN lyrics IS NULL OR NOT regexp_matches(lyrics, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'blank' ELSE 'ok' END AS status
FROM score_requests
