-- The register rows that have a name or a code.
SELECT * EXCLUDE (code, record_hash, raw_json, parsable)
FROM housing_rows
WHERE name IS NOT NULL OR code IS NOT NULL
