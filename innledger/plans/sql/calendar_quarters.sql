-- The quarters of the calendar, each with 00:00 UTC on its last day.
SELECT
    (year(first_day) * 10 + quarter(first_day))::INTEGER AS quarter_sk,
    to_timestamp(epoch(first_day + INTERVAL 3 MONTH - INTERVAL 1 DAY)) AS quarter_end
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2036-01-01', INTERVAL 3 MONTH) AS days (first_day)
