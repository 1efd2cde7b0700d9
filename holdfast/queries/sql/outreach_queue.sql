-- The flagged users in calling order.
-- uses: classify_churn, uplift_band
SELECT user_id, row_number() OVER queue AS queue_no, churn_type, band, churn_prob,
       sum(churn_prob) OVER queue AS expected_churners
FROM classify_churn JOIN uplift_band USING (user_id, churn_type)
WHERE churn_type != 'not_churned'
WINDOW queue AS (ORDER BY band != 'high', band != 'medium', churn_prob DESC, user_id)
