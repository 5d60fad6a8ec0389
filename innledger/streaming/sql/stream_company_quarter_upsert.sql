-- The stream ends with what the batch query gives.
SELECT * FROM company_quarter_latest
