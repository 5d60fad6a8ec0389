-- Each company's turnover spread over its accommodations by their beds.
SELECT
    accommodation_bk,
    quarter_sk,
    company_id,
    type,
    region,
    beds_total,
    (sum(beds_total) OVER (PARTITION BY company_id, quarter_sk))::BIGINT AS company_beds,
    beds_total / nullif(company_beds, 0) AS bed_share,
    turnover_eur * bed_share AS allocated_eur
FROM accommodation_quarter_latest
JOIN company_quarter_latest USING (company_id, quarter_sk)
WHERE turnover_eur IS NOT NULL
QUALIFY company_beds > 0
