-- Each accommodation's distinct features over all months, case kept.
SELECT DISTINCT property_bk, accommodation_name, feature_name FROM feature_mentions
