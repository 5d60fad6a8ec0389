-- Where each quarter's hashes are in the mirror, and what is wrong with the mirror's rows.
WITH bronze AS (
    SELECT
        period_quarter,
        count(*) AS bronze_cnt,
        count(*) FILTER (here) AS mirrored_cnt,
        count(*) FILTER (anywhere AND NOT here) AS elsewhere_cnt,
        count(*) FILTER (NOT anywhere) AS missing_cnt
    FROM (
        SELECT
            tax_raw.period_quarter,
            coalesce(bool_or(tax_mirror.period_quarter = tax_raw.period_quarter), false) AS here,
            count(tax_mirror.record_hash) > 0 AS anywhere
        FROM tax_raw
        LEFT JOIN tax_mirror USING (record_hash)
        GROUP BY tax_raw.period_quarter, record_hash
    )
    GROUP BY period_quarter
),
mirror AS (
    SELECT
        period_quarter,
        count(DISTINCT record_hash) FILTER (record_hash NOT IN (SELECT record_hash FROM tax_raw)) AS stale_cnt,
        count(record_hash) - count(DISTINCT record_hash) AS duplicate_cnt,
        count(*) FILTER (record_hash IS NULL OR raw_json IS NULL OR record_hash <> sha256(raw_json)) AS damaged_cnt
    FROM tax_mirror
    GROUP BY period_quarter
)
SELECT period_quarter, coalesce(max(COLUMNS('_cnt$')), 0)
FROM (SELECT * FROM bronze UNION ALL BY NAME SELECT * FROM mirror)
GROUP BY period_quarter
