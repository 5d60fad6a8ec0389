-- Each tax code's last known attributes and contact details, every column chosen on its own.
WITH attributes AS (
    SELECT
        registry_code,
        first(company_name ORDER BY company_name IS NULL, ingested_at DESC, year DESC, company_name DESC) AS name,
        first(activity ORDER BY activity IS NULL, ingested_at DESC, year DESC, activity DESC) AS activity,
        first(municipality ORDER BY municipality IS NULL, ingested_at DESC, year DESC, municipality DESC)
            AS municipality,
        first(county ORDER BY county IS NULL, ingested_at DESC, year DESC, county DESC) AS county
    FROM stg_tax_company_quarter
    GROUP BY registry_code
),
details AS (
    SELECT
        property_bk AS registry_code,
        detail,
        first(text ORDER BY period_date DESC, ingested_at DESC, text DESC) AS text
    FROM stg_housing_accommodation
    UNPIVOT (text FOR detail IN (company_website, company_email, company_phone, company_address))
    GROUP BY ALL
)
SELECT
    registry_code,
    name,
    activity,
    coalesce(max(text) FILTER (detail = 'company_website'), '') AS website,
    coalesce(max(text) FILTER (detail = 'company_email'), '') AS email,
    coalesce(max(text) FILTER (detail = 'company_phone'), '') AS phone,
    coalesce(max(text) FILTER (detail = 'company_address'), '') AS address,
    municipality,
    county
FROM attributes
LEFT JOIN details USING (registry_code)
GROUP BY ALL
