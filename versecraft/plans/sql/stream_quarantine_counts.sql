-- Quarantined pages and items per search run and reason.
WITH pages AS (
  SELECT page_id, run_id, body, try_cast(body AS JSON) AS j FROM search_pages
), valid AS (
  SELECT *, json_extract(j, '$.tracks.items') AS items FROM pages
  WHERE j IS NOT NULL AND json_type(j, '$.tracks.items') = 'ARRAY'
), items AS (
  SELECT run_id, pos, json_extract(items, '$[' || pos || ']') AS item
  FROM (SELECT *, unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos FROM valid)
), rejects AS (
  SELECT run_id, CASE WHEN body IS NULL THEN 'missing_body' WHEN j IS NULL THEN 'bad_json' ELSE 'no_items' END AS reason,
         1 AS is_page
  FROM pages WHERE j IS NULL OR json_type(j, '$.tracks.items') IS DISTINCT FROM 'ARRAY'
  UNION ALL
  SELECT run_id,
         CASE WHEN json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR' THEN 'no_title' ELSE 'no_artist' END, 0
  FROM items
  WHERE json_type(item, '$.name') IS DISTINCT FROM 'VARCHAR'
     OR json_type(item, '$.artists') IS DISTINCT FROM 'ARRAY'
     OR json_type(item, '$.artists[0].name') IS DISTINCT FROM 'VARCHAR'
)
SELECT run_id, reason, count(*) FILTER (WHERE is_page = 1) AS pages, count(*) FILTER (WHERE is_page = 0) AS items
FROM rejects GROUP BY run_id, reason
