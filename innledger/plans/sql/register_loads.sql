-- The monthly loads, numbered in time order.
SELECT period_date, row_number() OVER (ORDER BY period_date) AS load_no
FROM (SELECT DISTINCT period_date FROM stg_housing_accommodation)
