-- The tiers and flags of every attempt.
SELECT cohort, transaction_id, user_id,
       coalesce(bank.tier, 0) AS bank_country_tier,
       coalesce(billing.tier, 0) AS billing_country_tier,
       if(failure_code IS NULL, 0, 1) AS failed,
       if(cvc_check = 'pass', 1, 0) AS cvc_pass,
       if(cvc_check IN ('not_provided', 'unavailable'), 1, 0) AS cvc_missing,
       if(card_3d_secure_support = 'recommended' AND is_3d_secure_authenticated ILIKE 'false', 1, 0)
           AS secure_fail,
       if(digital_wallet = 'none', 0, 1) AS uses_wallet,
       if(billing_address_country = card_country, 0, 1) AS mismatch,
       if(card_funding = 'debit', 1, 0) AS debit,
       if(is_business ILIKE 'true', 1, 0) AS business,
       if(is_virtual ILIKE 'true', 1, 0) AS virtual,
       if(is_prepaid ILIKE 'true', 1, 0) AS prepaid
FROM payment_attempts
LEFT JOIN country_tiers bank ON bank.country_code = bank_country
LEFT JOIN country_tiers billing ON billing.country_code = billing_address_country
