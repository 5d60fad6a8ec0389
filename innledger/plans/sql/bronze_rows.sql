-- Both bronze tables as one, and whether each payload is a JSON object.
SELECT *, CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS parsable
FROM (
    SELECT 'housing' AS source, period_date AS period, * EXCLUDE (period_date) FROM housing_raw
    UNION ALL BY NAME
    SELECT 'tax' AS source, period_quarter AS period, * EXCLUDE (period_quarter) FROM tax_raw
)
