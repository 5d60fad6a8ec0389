-- The last ingested bronze row per source, month and hash.
SELECT source, period, record_hash, which, source_url, source_file, raw_json, ingested_at
FROM bronze_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY source, date_trunc('month', period), record_hash ORDER BY ingested_at DESC, period DESC
)
