-- Each company with all those that it reaches through shared contacts.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT registry_code AS company_id, unnest([
        CASE WHEN company_email LIKE '%@%' THEN lower(trim(company_email, ' ')) END,
        nullif(regexp_extract(regexp_replace(company_phone, '[^0-9]', '', 'g'), '.{7,}'), '')
    ]) AS contact
    FROM stg_housing_accommodation
    WHERE registry_code IS NOT NULL
),
reached (company_id, other) AS (
    SELECT company_id, company_id FROM contacts
    UNION
    SELECT reached.company_id, beyond.company_id
    FROM reached
    JOIN contacts ON contacts.company_id = reached.other
    JOIN contacts AS beyond ON beyond.contact = contacts.contact
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY company_id
