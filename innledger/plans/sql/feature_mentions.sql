-- Every feature in every list of a register row that has a name and a code under the main key.
SELECT *
FROM (
    SELECT
        period AS period_date,
        nullif(regexp_replace(texts['Ettevõtte registrikood'], '\.0$', ''), '') AS property_bk,
        texts['Turismiobjekti nimi'] AS accommodation_name,
        trim(unnest(list_concat(
            regexp_split_to_array(texts['Omadused ja üldine varustus'], '[,;\n\r]'),
            regexp_split_to_array(texts['Teemaviited'], '[,;\n\r]')
        )), ' ') AS feature_name
    FROM bronze_fields
    WHERE source = 'housing'
)
WHERE property_bk IS NOT NULL AND accommodation_name IS NOT NULL AND feature_name <> ''
