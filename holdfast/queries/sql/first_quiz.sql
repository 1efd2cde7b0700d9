-- Each user's first quiz.
SELECT cohort, user_id, row_seq, frustration, first_feature, flow_type, experience, usage_plan,
       role, source, team_size
FROM quiz_answers
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cohort, user_id ORDER BY row_seq) = 1
