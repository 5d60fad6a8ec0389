-- Each company quarter's newest turnover over its newest beds.
SELECT *, turnover_eur / nullif(beds_total, 0) AS turnover_per_bed FROM company_capacity
