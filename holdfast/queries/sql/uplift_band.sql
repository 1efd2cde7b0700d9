-- Each test user's uplift band.
-- uses: classify_churn, test_features
SELECT user_id, churn_type, risk_factors, outcome[2] AS band, wording AS uplift_score
FROM (
    SELECT user_id, churn_type,
           CASE WHEN churn_type = 'invol_churn' THEN card_country_mismatch + has_prepaid
               + high_risk_country + has_secure_fail + (payment_fail_rate > 0.8::DOUBLE)::INT
           END AS risk_factors,
           CASE WHEN churn_type = 'not_churned' THEN ['none', 'n/a']
                WHEN risk_factors <= 1 THEN ['invol_high', 'high']
                WHEN risk_factors = 2 THEN ['invol_medium', 'medium']
                WHEN churn_type = 'invol_churn' THEN ['invol_low', 'low']
                WHEN nsfw_rate > 0.5 THEN ['vol_blocked', 'low']
                WHEN gen_count = 0 THEN ['vol_idle', 'medium']
                WHEN unique_models <= 1 THEN ['vol_narrow', 'high']
                ELSE ['vol_other', 'medium'] END AS outcome
    FROM classify_churn JOIN test_features USING (user_id)
)
JOIN wordings ON wording_key = 'uplift.' || outcome[1]
