-- Each accommodation's features in lower case, with the months first and last listed.
SELECT
    lower(property_bk || '|' || accommodation_name) AS accommodation_bk,
    lower(feature_name) AS feature,
    min(period_date) AS first_period,
    max(period_date) AS last_period
FROM feature_mentions
GROUP BY ALL
