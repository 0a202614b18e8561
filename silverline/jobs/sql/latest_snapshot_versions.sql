-- The two newest snapshot versions.
WITH v AS (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots ORDER BY s DESC LIMIT 2)
SELECT s AS snapshot_taken_at, CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS recency FROM v
