-- Every bronze row with its payload as two maps by key: the texts, and those that are numbers.
SELECT *
FROM bronze_rows
LEFT JOIN (
    SELECT
        raw_json,
        map_from_entries(list((key, text))) AS texts,
        map_from_entries(list((key, CASE WHEN isfinite(number) THEN number END))) AS numbers
    FROM (SELECT *, try_cast(text AS DOUBLE) AS number FROM payload_entries)
    GROUP BY raw_json
) USING (raw_json)
