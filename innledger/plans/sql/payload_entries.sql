-- The top-level entries of each distinct payload. Null, bare NaN and '' have no text.
SELECT
    raw_json, entry.key, entry.type,
    nullif(entry.value ->> '$', CASE WHEN entry.type = 'DOUBLE' THEN 'NaN' ELSE '' END) AS text
FROM (SELECT DISTINCT raw_json FROM bronze_rows WHERE parsable), json_each(raw_json) AS entry
QUALIFY row_number() OVER (PARTITION BY raw_json, entry.key ORDER BY entry.id DESC) = 1
