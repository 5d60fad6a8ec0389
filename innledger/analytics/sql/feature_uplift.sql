-- Every recent allocation row set against every feature, as having it or not.
WITH recent AS (
    SELECT * FROM turnover_allocation QUALIFY dense_rank() OVER (ORDER BY quarter_sk DESC) <= 4
),
judged AS (
    SELECT recent.*, feature, first_period IS NOT NULL AS has_it
    FROM recent
    CROSS JOIN (SELECT DISTINCT feature FROM accommodation_own_features)
    LEFT JOIN accommodation_own_features USING (accommodation_bk, feature)
)
SELECT
    feature,
    count(DISTINCT accommodation_bk) FILTER (has_it) AS accommodations_cnt,
    sum(allocated_eur) FILTER (has_it) / nullif(sum(beds_total) FILTER (has_it), 0) AS with_per_bed,
    sum(allocated_eur) FILTER (NOT has_it) / nullif(sum(beds_total) FILTER (NOT has_it), 0) AS without_per_bed,
    with_per_bed / nullif(without_per_bed, 0) AS uplift
FROM judged
GROUP BY feature
HAVING bool_or(has_it)
