-- Leads and converted leads per source in the newest snapshot.
SELECT LeadSource, count(*) AS leads, CAST(count_if(trim(Status, ' ') = 'Closed - Converted') AS BIGINT) AS converted,
       CAST(count_if(trim(Status, ' ') = 'Closed - Converted') AS DOUBLE) / count(*) AS conversion_rate
FROM lead_snapshots WHERE snapshot_taken_at = (SELECT max(snapshot_taken_at) FROM lead_snapshots)
GROUP BY LeadSource
