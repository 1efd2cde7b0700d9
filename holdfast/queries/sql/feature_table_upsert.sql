-- The full feature table beside three features as of the loads before March 2025.
-- uses: feature_table, scoring_population
WITH old_usage AS (
    SELECT cohort, user_id, count(generation_id) AS requests
    FROM generations WHERE loaded_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY ALL
), old_buyers AS (
    SELECT DISTINCT cohort, transaction_id, user_id FROM purchases
    WHERE loaded_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AND user_id IS NOT NULL
), old_attempts AS (
    SELECT a.cohort, coalesce(a.user_id, b.user_id) AS user_id, a.transaction_id, failure_code,
           billing_address_country AS country
    FROM payment_attempts a
    LEFT JOIN old_buyers b
        ON b.cohort = a.cohort AND b.transaction_id = if(a.user_id IS NULL, a.transaction_id, NULL)
    WHERE loaded_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
), old_rates AS (
    SELECT cohort, country, count(failure_code) / count(*) AS rate,
           rate - avg(rate) OVER (PARTITION BY cohort) >= 1e-12 AS high_risk
    FROM old_attempts WHERE country IS NOT NULL GROUP BY cohort, country
), old_payments AS (
    SELECT cohort, user_id, count(transaction_id) AS tries, max(if(high_risk, 1, 0)) AS risky
    FROM old_attempts LEFT JOIN old_rates USING (cohort, country) GROUP BY ALL
), old_users AS (
    SELECT cohort, user_id FROM user_roster
    UNION
    SELECT * FROM (
        SELECT cohort, user_id FROM subscriptions UNION SELECT cohort, user_id FROM old_usage
    ) WHERE cohort = 'test' AND NOT EXISTS (FROM scoring_population WHERE listed)
)
SELECT f.*, coalesce(requests, 0) AS base_gen_count, coalesce(tries, 0) AS base_txn_count,
       coalesce(risky, 0) AS base_high_risk_country
FROM feature_table f
LEFT JOIN (
    FROM old_users
    LEFT JOIN old_usage USING (cohort, user_id)
    LEFT JOIN old_payments USING (cohort, user_id)
) USING (cohort, user_id)
