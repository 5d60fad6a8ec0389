-- The mirror, and each hash that it lacks with all rows of that hash's earliest quarter.
SELECT * FROM tax_mirror
UNION ALL
SELECT *
FROM tax_raw
ANTI JOIN tax_mirror USING (record_hash)
QUALIFY period_quarter = min(period_quarter) OVER (PARTITION BY record_hash)
