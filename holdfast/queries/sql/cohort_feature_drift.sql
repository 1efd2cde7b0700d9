-- How each feature differs between the cohorts.
-- uses: rounded_values
SELECT feature,
       avg(value) FILTER (cohort = 'train') AS train_mean,
       avg(value) FILTER (cohort = 'test') AS test_mean,
       avg((value = 0)::INT) FILTER (cohort = 'train') AS train_zero_share,
       avg((value = 0)::INT) FILTER (cohort = 'test') AS test_zero_share,
       max(abs(train_share - test_share)) AS ks_distance
FROM feature_catalog
LEFT JOIN (
    SELECT *,
           count(*) FILTER (cohort = 'train') OVER up_to
               / nullif(count(*) FILTER (cohort = 'train') OVER whole, 0) AS train_share,
           count(*) FILTER (cohort = 'test') OVER up_to
               / nullif(count(*) FILTER (cohort = 'test') OVER whole, 0) AS test_share
    FROM rounded_values
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
) USING (feature)
GROUP BY feature
