-- The distinct features, whatever their case.
SELECT unhex(left(md5(name), 16))::BIT::BIGINT AS feature_sk, name
FROM (SELECT DISTINCT lower(feature_name) AS name FROM stg_housing_features)
