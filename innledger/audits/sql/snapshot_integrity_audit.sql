-- The broken keys of both histories, found by setting each version against the key's others.
WITH versions AS MATERIALIZED (
    SELECT *, coalesce(valid_to, 'infinity') AS ends, row_number() OVER () AS version_id
    FROM (
        SELECT 'company_snapshot' AS table_name, registry_code AS business_key, valid_from, valid_to
        FROM company_snapshot
        UNION ALL
        SELECT 'accommodation_snapshot', accommodation_bk, valid_from, valid_to FROM accommodation_snapshot
    )
),
judged AS (
    SELECT this.*, EXISTS (
        SELECT 1
        FROM versions AS other
        WHERE other.table_name = this.table_name
            AND other.business_key IS NOT DISTINCT FROM this.business_key
            AND other.version_id <> this.version_id
            AND greatest(other.valid_from, this.valid_from) < least(other.ends, this.ends)
    ) AS shares_time
    FROM versions AS this
)
SELECT
    table_name,
    business_key,
    count(*) AS versions_cnt,
    count(*) FILTER (valid_to IS NULL) AS open_cnt,
    count(*) FILTER (valid_to <= valid_from) AS empty_cnt,
    count(*) FILTER (shares_time) AS overlap_cnt
FROM judged
GROUP BY table_name, business_key
HAVING business_key IS NULL OR open_cnt > 1 OR empty_cnt > 0 OR overlap_cnt > 0
