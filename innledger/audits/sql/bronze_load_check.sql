-- Rows and distinct hashes of every period that is present or was skipped.
WITH spans AS (
    SELECT source, if(source = 'housing', 'month', 'quarter') AS unit, min(period) AS low, max(period) AS high
    FROM bronze_rows
    GROUP BY source
),
periods AS (
    SELECT source, period FROM bronze_rows
    UNION
    SELECT source, day::DATE
    FROM (SELECT *, unnest(generate_series(low, high, INTERVAL 1 DAY)) AS day FROM spans)
    WHERE day = date_trunc(unit, day)
)
SELECT
    source,
    period,
    count(record_hash) AS row_cnt,
    count(DISTINCT record_hash) AS hash_cnt,
    row_cnt - hash_cnt AS duplicate_cnt,
    CASE WHEN row_cnt = 0 THEN 'empty' WHEN duplicate_cnt > 0 THEN 'duplicates' ELSE 'ok' END AS status
FROM periods
LEFT JOIN bronze_rows USING (source, period)
GROUP BY source, period
