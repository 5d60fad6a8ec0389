-- The company history with one version per start, each cut off where the next begins.
WITH versions AS (
    SELECT *
    FROM company_snapshot
    WHERE registry_code IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY registry_code, valid_from
        ORDER BY valid_to DESC NULLS FIRST, name DESC, activity DESC, website DESC, email DESC, phone DESC,
            address DESC, municipality DESC, county DESC
    )
)
SELECT * REPLACE (least(valid_to, lead(valid_from) OVER (PARTITION BY registry_code ORDER BY valid_from)) AS valid_to)
FROM versions
