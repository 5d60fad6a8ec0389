-- Each payload cut into strings, bare NaN and other text, and put together again with null for NaN.
WITH cut AS (
    SELECT *, CASE WHEN parsable THEN regexp_extract_all(raw_json, '(?s)"(?:[^"\\]|\\.)*"|NaN|[^"N]+|.') END AS tokens
    FROM bronze_rows
)
SELECT
    source,
    period,
    record_hash,
    array_to_string([CASE WHEN token = 'NaN' THEN 'null' ELSE token END FOR token IN tokens], '') AS clean_json,
    sha256(clean_json) AS clean_hash,
    len([token FOR token IN tokens IF token = 'NaN'])::INTEGER AS nan_cnt
FROM cut
