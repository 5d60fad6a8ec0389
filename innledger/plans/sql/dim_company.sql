-- Every company version that has a code.
SELECT
    unhex(left(md5(company_id), 16))::BIT::BIGINT AS company_sk,
    company_id, name, activity, website, email, phone, address, municipality, county,
    valid_from AS effective_from,
    coalesce(valid_to, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS effective_to,
    (effective_to >= TIMESTAMPTZ '9999-01-01 00:00:00+00')::INTEGER AS is_current
FROM (SELECT *, regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id FROM company_snapshot_merge)
WHERE company_id IS NOT NULL
