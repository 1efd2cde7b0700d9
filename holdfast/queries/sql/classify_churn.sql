-- Each test user's predicted type.
-- uses: score_users, decision_threshold
SELECT user_id, churn_prob, if(flagged, s.invol_prob, NULL) AS invol_prob,
       if(flagged, if(s.invol_prob > 0.5, 'invol_churn', 'vol_churn'), 'not_churned') AS churn_type
FROM (
    SELECT *, churn_prob >= (SELECT threshold FROM decision_threshold) AS flagged
    FROM score_users WHERE cohort = 'test'
) s
