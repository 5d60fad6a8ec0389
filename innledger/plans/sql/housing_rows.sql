-- Every register row, typed, before any filter.
WITH typed AS (
    SELECT *, map_from_entries([
        (entry.key, try_cast(entry.value AS INTEGER))
        FOR entry IN map_entries(numbers) IF entry.value = floor(entry.value)
    ]) AS wholes
    FROM bronze_fields
    WHERE source = 'housing'
)
SELECT
    period AS period_date,
    ingested_at,
    coalesce(
        texts['Ettevõtte registrikood'], texts['ettevõtte registrikood'], texts['Ettevotte registrikood'],
        texts['Ettevõtte regnr'], texts['Registrikood'], texts['Reg nr']
    ) AS code,
    nullif(regexp_replace(code, '\.0$', ''), '') AS property_bk,
    nullif(regexp_replace(property_bk, '[^0-9]', '', 'g'), '') AS registry_code,
    texts['Turismiobjekti nimi'] AS name,
    texts['Kategooria'] AS category,
    texts['Tüüp'] AS type,
    wholes['Tärnid'] AS stars,
    texts['Broneerimise link'] AS booking_link,
    coalesce(wholes['Tubade arv kokku'], 0) AS rooms_cnt,
    coalesce(wholes['Voodikohad'], 0) AS beds_total,
    coalesce(wholes['Voodikohtade arv kõrghooajal'], 0) AS beds_high_season,
    coalesce(wholes['Voodikohtade arv madalhooajal'], 0) AS beds_low_season,
    coalesce(wholes['Haagissuvila kohtade arv'], 0) AS caravan_spots,
    coalesce(wholes['Telkimiskohtade arv'], 0) AS tent_spots,
    texts['Hooaeg'] AS seasonal_flag_raw,
    texts['Hooaja periood'] AS season_period,
    texts['Lahtiolekuaeg'] AS opening_hours_type,
    texts['Avatud ajad'] AS opening_times,
    texts['Turismiobjekti aadress'] AS address,
    texts['Piirkond'] AS region,
    texts['Saared'] AS island,
    texts['Ettevõtte nimi'] AS company_name,
    texts['Ettevõtte koduleht'] AS company_website,
    texts['Ettevõtte e-post'] AS company_email,
    texts['Ettevõtte telefon'] AS company_phone,
    texts['Ettevõtte aadress'] AS company_address,
    texts['facebook'] AS facebook,
    texts['instagram'] AS instagram,
    texts['tiktok'] AS tiktok,
    date_trunc('month', period)::DATE AS observed_month,
    (observed_month - INTERVAL 1 MONTH)::DATE AS reference_month,
    date_trunc('quarter', observed_month - INTERVAL 4 MONTH)::DATE AS reporting_quarter_start,
    (year(reporting_quarter_start) * 10 + quarter(reporting_quarter_start))::INTEGER AS reporting_quarter_sk,
    record_hash,
    raw_json,
    parsable
FROM typed
