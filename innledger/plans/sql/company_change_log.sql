-- Each attribute that differs between a company's stored version and the one before it.
WITH versions AS (
    SELECT *
    FROM company_snapshot
    WHERE registry_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY registry_code, valid_from
        ORDER BY name DESC, activity DESC, website DESC, email DESC, phone DESC, address DESC,
            municipality DESC, county DESC
    )
)
SELECT registry_code, valid_from AS changed_at, attribute, lag(new_value) OVER in_time AS old_value, new_value
FROM versions
UNPIVOT INCLUDE NULLS (
    new_value FOR attribute IN (name, activity, website, email, phone, address, municipality, county)
)
WINDOW in_time AS (PARTITION BY registry_code, attribute ORDER BY valid_from)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
