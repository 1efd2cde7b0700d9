-- The campaign per type and band.
-- uses: classify_churn, uplift_band, test_features, loyalty_discount
SELECT churn_type, band, count(*) AS users, users / sum(users) OVER () AS share,
       sum(churn_prob) AS expected_churners,
       sum(f.lifetime_spend) AS lifetime_spend,
       sum(churn_prob * f.lifetime_spend) AS spend_at_risk,
       if(churn_type = 'invol_churn', avg(discount_pct), NULL) AS avg_discount_pct
FROM classify_churn
JOIN uplift_band USING (user_id, churn_type)
JOIN test_features f USING (user_id)
JOIN loyalty_discount USING (user_id)
GROUP BY churn_type, band
