WITH names AS (
  SELECT trim(regexp_replace(lower(full_name), '[\s\p{Z}]+', ' ', 'g'), ' ') AS name, count(*) AS guests
  FROM guests GROUP BY 1 HAVING name <> ''
), sets AS (
  SELECT name, guests, list_distinct([substr(name, k, 3) FOR k IN range(1, greatest(length(name) - 2, 1) + 1)]) AS pieces
  FROM names
), pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.pieces, b.pieces)) AS shared,
    len(a.pieces) + len(b.pieces) AS both_sizes, a.guests AS guests_a, b.guests AS guests_b
  FROM sets a JOIN sets b ON a.name < b.name
)
SELECT name_a, name_b, shared / (both_sizes - shared) AS similarity, guests_a, guests_b
FROM pairs WHERE shared / (both_sizes - shared) >= 0.6
