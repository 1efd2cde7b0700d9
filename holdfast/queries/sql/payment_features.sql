-- Each user's payment features.
-- uses: linked_attempts, country_fail_rates
SELECT a.cohort, user_id,
       count(failure_code) / greatest(count(transaction_id), 1) AS payment_fail_rate,
       count(failure_code) AS fail_count,
       count(transaction_id) AS txn_count,
       max(if(billing_address_country = card_country, 0, 1)) AS card_country_mismatch,
       max(if(a.is_prepaid ILIKE 'true', 1, 0)) AS has_prepaid,
       max(if(card_funding = 'debit', 1, 0)) AS has_debit,
       max(if(r.high_risk, 1, 0)) AS high_risk_country,
       max(coalesce(bank.tier, 0)) AS bank_country_tier,
       max(coalesce(billing.tier, 0)) AS billing_country_tier,
       coalesce(sum(amount_in_usd) FILTER (NOT isnan(amount_in_usd)), 0) AS total_spend_txn,
       avg(amount_in_usd) FILTER (NOT isnan(amount_in_usd)) AS avg_spend_txn,
       avg(if(cvc_check = 'pass', 1, 0)) AS cvc_pass_rate,
       avg(if(cvc_check IN ('not_provided', 'unavailable'), 1, 0)) AS cvc_missing_rate,
       max(if(card_3d_secure_support = 'recommended'
              AND is_3d_secure_authenticated ILIKE 'false', 1, 0)) AS has_secure_fail,
       max(if(a.is_business ILIKE 'true', 1, 0)) AS is_business,
       max(if(a.is_virtual ILIKE 'true', 1, 0)) AS is_virtual,
       max(if(digital_wallet = 'none', 0, 1)) AS uses_wallet
FROM linked_attempts a
LEFT JOIN country_fail_rates r ON r.cohort = a.cohort AND r.country = billing_address_country
LEFT JOIN country_tiers bank ON bank.country_code = bank_country
LEFT JOIN country_tiers billing ON billing.country_code = billing_address_country
WHERE user_id IS NOT NULL
GROUP BY a.cohort, user_id
