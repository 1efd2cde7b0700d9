-- The exact daily and trailing 14-day active users, which the sketches estimate.
-- uses: clean_usage
WITH visits AS (
    SELECT cohort, user_id, created_at::DATE AS event_day, count(*) AS requests
    FROM clean_usage WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), days AS (
    SELECT cohort, event_day, sum(requests)::BIGINT AS requests, count(*) AS daily_users
    FROM visits GROUP BY ALL
)
SELECT d.cohort, d.event_day, d.requests, d.daily_users, count(DISTINCT v.user_id) AS users_14d
FROM days d
JOIN visits v ON v.cohort = d.cohort AND v.event_day BETWEEN d.event_day - 13 AND d.event_day
GROUP BY ALL
