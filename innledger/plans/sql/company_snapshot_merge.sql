-- The company history after a merge at the default run time.
WITH source AS (
    SELECT * FROM stg_company_latest WHERE registry_code IS NOT NULL
),
judged AS (
    SELECT old.* REPLACE (
        CASE WHEN old.valid_to IS NULL AND source.registry_code IS NULL
            THEN TIMESTAMPTZ '2026-03-01 00:00:00+00' ELSE old.valid_to END AS valid_to
    )
    FROM company_snapshot AS old
    LEFT JOIN source ON old.registry_code = source.registry_code
        AND (old.name, old.activity, old.website, old.email, old.phone, old.address, old.municipality, old.county)
        IS NOT DISTINCT FROM (
            source.name, source.activity, source.website, source.email,
            source.phone, source.address, source.municipality, source.county
        )
)
SELECT * FROM judged
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from
FROM source
ANTI JOIN (SELECT * FROM judged WHERE valid_to IS NULL) USING (registry_code)
