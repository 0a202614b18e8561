-- Snapshot versions oldest first with their sizes.
SELECT snapshot_taken_at, CAST(row_number() OVER (ORDER BY snapshot_taken_at) AS INTEGER) AS version_no, lead_rows
FROM (SELECT snapshot_taken_at, count(*) AS lead_rows FROM lead_snapshots GROUP BY 1)
