-- Each capacity row with its company's figures of the same quarter.
SELECT *
FROM fact_accommodation_snapshot
JOIN fact_company_quarter USING (company_sk, company_id, quarter_sk)
