-- Ids repeated within a version, and NULL Ids.
SELECT snapshot_taken_at, Id, count(*) AS row_count FROM lead_snapshots
GROUP BY snapshot_taken_at, Id HAVING count(*) > 1 OR Id IS NULL
