-- The users of each stage with their label and that stage's score.
-- uses: stage_labels, score_users
SELECT stage, cohort, user_id, label,
       if(stage = 'churn', churn_margin, invol_margin) AS margin,
       if(stage = 'churn', churn_prob, invol_prob) AS score
FROM stage_labels JOIN score_users USING (cohort, user_id)
