-- Users per cohort, and those whom each source lacks.
-- uses: cohort_users, linked_attempts
SELECT cohort, count(*) AS users,
       count(*) FILTER (NOT used) AS no_usage,
       count(*) FILTER (NOT subscribed) AS no_subscription,
       count(*) FILTER (NOT bought) AS no_purchases,
       count(*) FILTER (NOT charged) AS no_payments,
       count(*) FILTER (NOT answered) AS no_quiz,
       count(*) FILTER (NOT (used OR subscribed OR bought OR charged OR answered)) AS no_data,
       count(*) FILTER (used AND subscribed AND bought AND charged AND answered) AS complete
FROM (
    SELECT cohort,
        EXISTS (FROM generations WHERE cohort = u.cohort AND user_id = u.user_id) AS used,
        EXISTS (FROM subscriptions WHERE cohort = u.cohort AND user_id = u.user_id) AS subscribed,
        EXISTS (FROM purchases WHERE cohort = u.cohort AND user_id = u.user_id) AS bought,
        EXISTS (FROM linked_attempts WHERE cohort = u.cohort AND user_id = u.user_id) AS charged,
        EXISTS (FROM quiz_answers WHERE cohort = u.cohort AND user_id = u.user_id) AS answered
    FROM cohort_users u
)
GROUP BY cohort
