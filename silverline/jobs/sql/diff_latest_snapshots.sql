-- Change set between the two newest snapshots, by fingerprint.
WITH v AS (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots ORDER BY s DESC LIMIT 2),
o AS (SELECT Id, true AS Id0, sha256(concat_ws('||', FirstName, LastName, Company, Email, Phone, Status)) AS h, Status FROM lead_snapshots WHERE snapshot_taken_at = (SELECT min(s) FROM v)),
n AS (SELECT Id, true AS Id0, sha256(concat_ws('||', FirstName, LastName, Company, Email, Phone, Status)) AS h, Status FROM lead_snapshots WHERE snapshot_taken_at = (SELECT max(s) FROM v))
SELECT coalesce(o.Id, n.Id) AS Id, o.Status AS old_status, n.Status AS new_status, CASE WHEN o.Id0 IS NULL THEN 'INSERT' WHEN n.Id0 IS NULL THEN 'DELETE' WHEN o.h <> n.h THEN 'UPDATE' ELSE 'UNCHANGED' END AS change_type
FROM o FULL JOIN n ON o.Id = n.Id
