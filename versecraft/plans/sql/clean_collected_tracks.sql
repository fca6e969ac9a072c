-- New labelled tracks: complete, first per text then per title, non-ASCII and tags removed.
WITH pages AS (
  SELECT page_id, run_id, query_genre, page_offset, fetched_at, try_cast(body AS JSON) AS j FROM search_pages
), valid AS (
  SELECT *, json_extract(j, '$.tracks.items') AS items FROM pages
  WHERE j IS NOT NULL AND json_type(j, '$.tracks.items') = 'ARRAY'
), chosen AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY run_id, page_offset ORDER BY fetched_at, page_id) = 1
), first_items AS (
  SELECT page_id, run_id, query_genre, page_offset, fetched_at, pos AS position, json_extract(items, '$[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM chosen)
), first_hits AS (
  SELECT run_id, CAST(page_offset + position AS INTEGER) AS hit_rank, page_id, query_genre, CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') END AS track_id,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN json_extract_string(item, '$.name') END AS track_name,
       CASE WHEN json_type(item, '$.artists') = 'ARRAY' AND json_type(item, '$.artists[0].name') = 'VARCHAR'
            THEN json_extract_string(item, '$.artists[0].name') END AS artist_name,
       CAST(CASE WHEN json_type(item, '$.artists') = 'ARRAY' THEN json_array_length(item, '$.artists') ELSE 0 END AS INTEGER) AS artist_count,
       CASE WHEN json_type(item, '$.album.release_date') = 'VARCHAR' THEN json_extract_string(item, '$.album.release_date') END AS release_date
  FROM first_items WHERE page_offset + position < 200
), latest AS (
  SELECT artist_name, track_name, lookup_id, lyrics FROM lyric_texts
  QUALIFY row_number() OVER (PARTITION BY artist_name, track_name ORDER BY fetched_at DESC, lookup_id DESC) = 1
), collected AS (
  SELECT h.run_id, h.hit_rank, h.track_id, h.artist_name, h.track_name, h.release_date, h.query_genre AS genre,
         regexp_replace(regexp_replace(l.lyrics, '^[^\n]*\n+', ''), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS lyrics
  FROM first_hits h JOIN latest l ON h.artist_name = l.artist_name AND h.track_name = l.track_name
  WHERE l.lyrics IS NOT NULL
), complete AS (
  SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
           AND CAST(substr(release_date, 1, 4) AS INTEGER) BETWEEN 1 AND 9999
           AND (length(release_date) = 4
                OR (length(release_date) = 7 AND CAST(substr(release_date, 6, 2) AS INTEGER) BETWEEN 1 AND 12)
                OR (length(release_date) = 10 AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL))
      THEN CAST(substr(release_date, 1, 4) AS BIGINT) END AS release_year FROM collected
), complete_kept AS (SELECT * FROM complete WHERE release_year IS NOT NULL AND lyrics IS NOT NULL),
by_text AS (SELECT * FROM complete_kept QUALIFY row_number() OVER (PARTITION BY lyrics ORDER BY run_id, hit_rank) = 1),
by_title AS (SELECT * FROM by_text QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY run_id, hit_rank) = 1),
cleaned AS (
  SELECT run_id, hit_rank, artist_name, track_name, release_year, genre,
         regexp_replace(regexp_replace(lyrics, '[^\x00-\x7F]+', '', 'g'), '\[[^\]\n]*\]', '', 'g') AS lyrics
  FROM by_title
)
SELECT run_id, hit_rank, artist_name, track_name, release_year, genre, lyrics FROM cleaned
