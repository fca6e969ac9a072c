-- Lyrics-page address of each hit with a first artist and a title.
WITH pages AS (
  SELECT page_id, run_id, query_genre, page_offset, fetched_at, try_cast(body AS JSON) AS j FROM search_pages
), valid AS (
  SELECT *, json_extract(j, '$.tracks.items') AS items FROM pages
  WHERE j IS NOT NULL AND json_type(j, '$.tracks.items') = 'ARRAY'
), items AS (
  SELECT page_id, run_id, query_genre, page_offset, fetched_at, pos AS position, json_extract(items, '$[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM valid)
), hits AS (SELECT page_id, CAST(position AS INTEGER) AS position, CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN json_extract_string(item, '$.id') END AS track_id,
       CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN json_extract_string(item, '$.name') END AS track_name,
       CASE WHEN json_type(item, '$.artists') = 'ARRAY' AND json_type(item, '$.artists[0].name') = 'VARCHAR'
            THEN json_extract_string(item, '$.artists[0].name') END AS artist_name,
       CAST(CASE WHEN json_type(item, '$.artists') = 'ARRAY' THEN json_array_length(item, '$.artists') ELSE 0 END AS INTEGER) AS artist_count,
       CASE WHEN json_type(item, '$.album.release_date') = 'VARCHAR' THEN json_extract_string(item, '$.album.release_date') END AS release_date FROM items)
SELECT page_id, position,
       'https://songtexts.example/' || replace(artist_name, ' ', '-') || '-' || replace(track_name, ' ', '-') || '-lyrics' AS url
FROM hits WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
