-- Fingerprint of the six tracked columns of every history row.
SELECT Id, snapshot_taken_at, sha256(concat_ws('||', FirstName, LastName, Company, Email, Phone, Status)) AS row_hash FROM lead_snapshots
