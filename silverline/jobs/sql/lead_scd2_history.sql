-- Validity intervals of each lead's tracked values.
WITH v AS (
  SELECT s, row_number() OVER (ORDER BY s) AS vno FROM (SELECT DISTINCT snapshot_taken_at AS s FROM lead_snapshots)
), st AS (
  SELECT l.Id, v.vno, v.s, l.FirstName, l.LastName, l.Company, l.Email, l.Phone, l.Status
  FROM lead_snapshots l JOIN v ON l.snapshot_taken_at = v.s
  WHERE l.Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.Id, v.vno ORDER BY l.FirstName ASC NULLS FIRST, l.LastName ASC NULLS FIRST,
          l.Company ASC NULLS FIRST, l.Email ASC NULLS FIRST, l.Phone ASC NULLS FIRST, l.Status ASC NULLS FIRST) = 1
), flagged AS (
  SELECT *, CASE WHEN lag(vno) OVER w IS NULL OR lag(vno) OVER w <> vno - 1
                   OR lag(FirstName) OVER w IS DISTINCT FROM FirstName OR lag(LastName) OVER w IS DISTINCT FROM LastName
                   OR lag(Company) OVER w IS DISTINCT FROM Company OR lag(Email) OVER w IS DISTINCT FROM Email
                   OR lag(Phone) OVER w IS DISTINCT FROM Phone OR lag(Status) OVER w IS DISTINCT FROM Status
              THEN 1 ELSE 0 END AS new_run
  FROM st WINDOW w AS (PARTITION BY Id ORDER BY vno)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY Id ORDER BY vno ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
), grouped AS (
  SELECT Id, run, min(vno) AS first_v, max(vno) AS last_v,
         arg_min(FirstName, vno) AS FirstName, arg_min(LastName, vno) AS LastName, arg_min(Company, vno) AS Company,
         arg_min(Email, vno) AS Email, arg_min(Phone, vno) AS Phone, arg_min(Status, vno) AS Status,
         min(s) AS valid_from
  FROM runs GROUP BY Id, run
)
SELECT g.Id, g.FirstName, g.LastName, g.Company, g.Email, g.Phone, g.Status, g.valid_from,
       a.s AS valid_to, a.s IS NULL AS is_current
FROM grouped g LEFT JOIN v a ON a.vno = g.last_v + 1
