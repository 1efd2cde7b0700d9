-- Users with a failed payment and a high-risk billing country.
-- uses: linked_attempts, country_fail_rates, payment_features
SELECT f.cohort, f.user_id, txn_count, fail_count, payment_fail_rate,
       r.country AS riskiest_country, r.fail_rate AS country_fail_rate
FROM payment_features f
JOIN linked_attempts a USING (cohort, user_id)
JOIN country_fail_rates r ON r.cohort = f.cohort AND r.country = a.billing_address_country
WHERE fail_count > 0 AND high_risk_country = 1
QUALIFY row_number() OVER (PARTITION BY f.cohort, f.user_id ORDER BY fail_rate DESC, country) = 1
