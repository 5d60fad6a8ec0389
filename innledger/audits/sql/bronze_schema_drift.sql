-- How often each key occurs in each load, and with what kinds of values.
WITH loads AS (
    SELECT source, period, count(*) AS payloads_cnt, lag(period) OVER (PARTITION BY source ORDER BY period) AS previous
    FROM bronze_rows
    WHERE parsable
    GROUP BY source, period
),
profile AS (
    SELECT
        source,
        period,
        previous,
        key AS json_key,
        count(*) AS rows_cnt,
        max(payloads_cnt) - count(*) AS absent_cnt,
        count(*) - count(text) AS missing_cnt,
        count(text) FILTER (type = 'VARCHAR') AS text_cnt,
        count(text) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_cnt
    FROM bronze_rows
    JOIN payload_entries USING (raw_json)
    JOIN loads USING (source, period)
    GROUP BY ALL
)
SELECT this.* EXCLUDE (previous), this.previous IS NOT NULL AND earlier.json_key IS NULL AS is_new
FROM profile AS this
LEFT JOIN profile AS earlier
    ON earlier.source = this.source AND earlier.period = this.previous AND earlier.json_key = this.json_key
