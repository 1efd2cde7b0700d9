-- Each user's first quiz and their number of quizzes.
-- uses: first_quiz
FROM first_quiz
JOIN (SELECT cohort, user_id, count(*) AS times_answered FROM quiz_answers GROUP BY ALL)
USING (cohort, user_id)
