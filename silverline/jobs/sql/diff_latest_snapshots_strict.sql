-- Change set between the two newest snapshots, value by value.
WITH v AS (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots ORDER BY s DESC LIMIT 2),
o AS (SELECT * FROM lead_snapshots WHERE snapshot_taken_at = (SELECT min(s) FROM v)),
n AS (SELECT * FROM lead_snapshots WHERE snapshot_taken_at = (SELECT max(s) FROM v))
SELECT coalesce(o.Id, n.Id) AS Id, o.Status AS old_status, n.Status AS new_status,
       CASE WHEN o.snapshot_taken_at IS NULL THEN 'INSERT' WHEN n.snapshot_taken_at IS NULL THEN 'DELETE'
            WHEN o.FirstName IS DISTINCT FROM n.FirstName OR o.LastName IS DISTINCT FROM n.LastName
              OR o.Company IS DISTINCT FROM n.Company OR o.Email IS DISTINCT FROM n.Email
              OR o.Phone IS DISTINCT FROM n.Phone OR o.Status IS DISTINCT FROM n.Status THEN 'UPDATE'
            ELSE 'UNCHANGED' END AS change_type
FROM o FULL JOIN n ON o.Id = n.Id
