-- The second-newest snapshot exactly as captured.
WITH v AS (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots ORDER BY s DESC LIMIT 2)
SELECT * FROM lead_snapshots WHERE snapshot_taken_at = (SELECT min(s) FROM v)
