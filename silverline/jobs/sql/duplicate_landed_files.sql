-- Files whose exact body landed before for the same table.
WITH ranked AS (
  SELECT path, source_table,
         row_number() OVER (PARTITION BY source_table, body ORDER BY landed_at, path) AS rn,
         first_value(path) OVER (PARTITION BY source_table, body ORDER BY landed_at, path) AS original_path
  FROM landed_files
)
SELECT path, source_table, original_path FROM ranked WHERE rn > 1
