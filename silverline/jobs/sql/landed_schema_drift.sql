-- Fields of later-wave records that no first-wave record of the table carried.
WITH valid AS (
  SELECT * FROM landed_files WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) ELSE false END
), recs AS (
  SELECT source_table, path, landed_at, unnest(json_extract(body, '$[*]')) AS rec FROM valid
), keys AS (
  SELECT DISTINCT source_table, path, landed_at, unnest(json_keys(rec)) AS column_name FROM recs
), firsts AS (
  SELECT DISTINCT source_table, column_name FROM keys WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT k.source_table AS table_name, k.column_name,
       first(k.path ORDER BY k.landed_at, k.path) AS first_seen_path, count(DISTINCT k.path) AS files
FROM keys k
WHERE k.landed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM firsts f WHERE f.source_table = k.source_table AND f.column_name = k.column_name)
GROUP BY 1, 2
