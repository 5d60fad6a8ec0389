-- The bronze rows that lead to no company or no calendar year.
SELECT
    * EXCLUDE (parsable, code, has_year),
    CASE WHEN NOT parsable THEN 'unparsable'
        WHEN code IS NULL THEN 'no_code'
        WHEN NOT regexp_matches(code, '[0-9]') THEN 'no_digits'
        WHEN has_year IS NOT TRUE THEN 'bad_year' END AS reason
FROM (
    SELECT
        'housing' AS source, period_date AS period, record_hash, raw_json, ingested_at,
        parsable, property_bk AS code, true AS has_year
    FROM housing_rows
    UNION ALL
    SELECT
        'tax', period_quarter, record_hash, raw_json, ingested_at,
        parsable, registry_code, year BETWEEN 2000 AND 2035
    FROM tax_rows
    WHERE quarter = 1
)
WHERE reason IS NOT NULL
