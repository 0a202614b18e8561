-- Per version after the first and per tracked lead column, leads present in it and in the
-- version before whose value in that column changed (NULL equal only to NULL).
WITH v AS (
  SELECT s, row_number() OVER (ORDER BY s) AS vno FROM (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots)
), st AS (
  SELECT l.Id, v.vno, v.s, l.FirstName, l.LastName, l.Company, l.Email, l.Phone, l.Status
  FROM lead_snapshots l JOIN v ON l.snapshot_taken_at = v.s
  WHERE l.Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.Id, v.vno ORDER BY l.FirstName ASC NULLS FIRST, l.LastName ASC NULLS FIRST,
          l.Company ASC NULLS FIRST, l.Email ASC NULLS FIRST, l.Phone ASC NULLS FIRST, l.Status ASC NULLS FIRST) = 1
), pairs AS (
  SELECT n.s, o.FirstName IS DISTINCT FROM n.FirstName AS c1, o.LastName IS DISTINCT FROM n.LastName AS c2,
         o.Company IS DISTINCT FROM n.Company AS c3, o.Email IS DISTINCT FROM n.Email AS c4,
         o.Phone IS DISTINCT FROM n.Phone AS c5, o.Status IS DISTINCT FROM n.Status AS c6
  FROM st n JOIN st o ON o.Id = n.Id AND o.vno = n.vno - 1
), per_version AS (
  SELECT v.s, count(p.s) AS paired_leads,
         count(*) FILTER (WHERE p.c1) AS c1, count(*) FILTER (WHERE p.c2) AS c2, count(*) FILTER (WHERE p.c3) AS c3,
         count(*) FILTER (WHERE p.c4) AS c4, count(*) FILTER (WHERE p.c5) AS c5, count(*) FILTER (WHERE p.c6) AS c6
  FROM v LEFT JOIN pairs p ON p.s = v.s WHERE v.vno > 1 GROUP BY v.s
)
SELECT s AS version, 'FirstName' AS column_name, paired_leads, c1 AS changed_leads FROM per_version
UNION ALL SELECT s, 'LastName', paired_leads, c2 FROM per_version
UNION ALL SELECT s, 'Company', paired_leads, c3 FROM per_version
UNION ALL SELECT s, 'Email', paired_leads, c4 FROM per_version
UNION ALL SELECT s, 'Phone', paired_leads, c5 FROM per_version
UNION ALL SELECT s, 'Status', paired_leads, c6 FROM per_version
