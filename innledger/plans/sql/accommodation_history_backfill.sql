-- One version for each run of consecutive loads that hold a key with equal tracked values.
WITH placed AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY accommodation_bk, state ORDER BY load_no) AS run_no
    FROM accommodation_load_states
    JOIN register_loads USING (period_date)
),
runs AS (
    SELECT * EXCLUDE (property_bk, period_date, load_no), min(period_date) AS valid_from, max(load_no) + 1 AS next_no
    FROM placed
    GROUP BY ALL
)
SELECT
    runs.accommodation_bk,
    row_number() OVER (PARTITION BY runs.accommodation_bk ORDER BY valid_from)::INTEGER AS version_no,
    runs.* EXCLUDE (accommodation_bk, state, run_no, next_no),
    register_loads.period_date AS valid_to,
    CASE WHEN placed.load_no IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS end_reason
FROM runs
LEFT JOIN register_loads ON register_loads.load_no = next_no
LEFT JOIN placed ON placed.accommodation_bk = runs.accommodation_bk AND placed.load_no = next_no
