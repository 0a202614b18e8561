-- Rows per change label for every version after the first.
WITH v AS (
  SELECT s, lead(s) OVER (ORDER BY s) AS nxt, lag(s) OVER (ORDER BY s) AS prv
  FROM (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots)
),
o AS (SELECT v.nxt AS pair, l.Id, true AS Id0, sha256(concat_ws('||', FirstName, LastName, Company, Email, Phone, Status)) AS h, l.Status
      FROM lead_snapshots l JOIN v ON l.snapshot_taken_at = v.s WHERE v.nxt IS NOT NULL),
n AS (SELECT v.s AS pair, l.Id, true AS Id0, sha256(concat_ws('||', FirstName, LastName, Company, Email, Phone, Status)) AS h, l.Status
      FROM lead_snapshots l JOIN v ON l.snapshot_taken_at = v.s WHERE v.prv IS NOT NULL),
d AS (
  SELECT coalesce(o.pair, n.pair) AS snapshot_taken_at, coalesce(o.Id, n.Id) AS Id,
         o.Status AS old_status, n.Status AS new_status, CASE WHEN o.Id0 IS NULL THEN 'INSERT' WHEN n.Id0 IS NULL THEN 'DELETE' WHEN o.h <> n.h THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type
  FROM o FULL JOIN n ON o.pair = n.pair AND o.Id = n.Id
)
SELECT snapshot_taken_at AS version, change_type, count(*) AS rows FROM d GROUP BY 1, 2
