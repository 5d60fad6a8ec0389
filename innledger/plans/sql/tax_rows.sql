-- Every tax row as its four quarters, typed, with missing figures left null.
SELECT
    nullif(regexp_replace(texts['Registry code'], '\.0$', ''), '') AS registry_code,
    regexp_replace(registry_code, '[^0-9]', '', 'g') AS company_id,
    CASE WHEN numbers['Year'] = floor(numbers['Year']) THEN try_cast(numbers['Year'] AS INTEGER) END AS year,
    quarter,
    try_cast(coalesce(year, 0)::BIGINT * 10 + quarter AS INTEGER) AS quarter_sk,
    numbers['Turnover ' || numeral || ' qtr'] AS turnover_eur,
    numbers['State taxes ' || numeral || ' qtr'] AS state_taxes_eur,
    numbers['Labour taxes and payments ' || numeral || ' qtr'] AS labour_taxes_eur,
    try_cast(trunc(numbers['Number of employees ' || numeral || ' qtr']) AS INTEGER) AS employees_cnt,
    texts['Name'] AS company_name,
    texts['Activity'] AS activity,
    nullif(trim(split_part(texts['County'], '(', 1), ' '), '') AS county,
    nullif(trim(coalesce(regexp_extract_all(texts['County'], '\(([^()]*)\)', 1)[-1], texts['County']), ' '), '')
        AS municipality,
    period AS period_quarter,
    ingested_at,
    record_hash,
    raw_json,
    parsable
FROM bronze_fields, (VALUES (1, 'I'), (2, 'II'), (3, 'III'), (4, 'IV')) AS quarters (quarter, numeral)
WHERE source = 'tax'
