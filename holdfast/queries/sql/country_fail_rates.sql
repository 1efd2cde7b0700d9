-- Failure rates per billing country.
-- uses: linked_attempts
SELECT *, avg(fail_rate) OVER (PARTITION BY cohort) AS mean_rate,
       fail_rate - mean_rate >= 1e-12 AS high_risk
FROM (
    SELECT cohort, billing_address_country AS country, count(*) AS attempts,
           count(failure_code) AS failures, failures / attempts AS fail_rate
    FROM linked_attempts WHERE billing_address_country IS NOT NULL GROUP BY 1, 2
)
