-- Bronze rows in time order, cut wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *, coalesce(ingested_at > lag(ingested_at) OVER in_time + INTERVAL 30 MINUTE, true) AS begins
    FROM bronze_rows
    WINDOW in_time AS (PARTITION BY source, period ORDER BY ingested_at)
)
SELECT
    source,
    period,
    first_at,
    max(ingested_at) AS last_at,
    count(*) AS row_cnt,
    sum(strlen(raw_json))::BIGINT AS payload_bytes
FROM (
    SELECT *, max(ingested_at) FILTER (begins) OVER (PARTITION BY source, period ORDER BY ingested_at) AS first_at
    FROM marked
)
GROUP BY ALL
