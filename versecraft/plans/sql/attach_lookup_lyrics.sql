-- First hits joined to the latest lookup of their exact first artist and title.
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
)
SELECT h.run_id, h.hit_rank, h.track_id, h.artist_name, h.track_name, l.lookup_id, l.lyrics
FROM first_hits h JOIN latest l ON h.artist_name = l.artist_name AND h.track_name = l.track_name
