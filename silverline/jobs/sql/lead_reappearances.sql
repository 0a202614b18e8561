-- Leads missing from one or more snapshot versions that were present again later.
WITH v AS (
  SELECT s, row_number() OVER (ORDER BY s) AS vno FROM (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots)
), seen AS (
  SELECT DISTINCT l.Id, v.s, v.vno FROM lead_snapshots l JOIN v ON l.snapshot_taken_at = v.s WHERE l.Id IS NOT NULL
), gaps AS (
  SELECT Id, lag(s) OVER w AS last_seen_at, s AS returned_at, CAST(vno - lag(vno) OVER w - 1 AS INTEGER) AS versions_absent
  FROM seen WINDOW w AS (PARTITION BY Id ORDER BY vno)
)
SELECT * FROM gaps WHERE versions_absent > 0
