-- Each current accommodation with every feature listed under its company's code.
SELECT DISTINCT accommodation_sk, feature_sk, accommodation_bk, name AS feature
FROM dim_accommodation
JOIN stg_housing_features ON lower(property_bk) = property_bk_norm
JOIN dim_feature ON name = lower(feature_name)
WHERE is_current = 1
