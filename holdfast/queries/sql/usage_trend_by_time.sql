-- Requests in the earlier and the later half of each user's active span.
-- uses: clean_usage
SELECT cohort, user_id,
       count(*) FILTER (t - earliest < latest - t) AS early_count,
       count(*) FILTER (t - earliest >= latest - t) AS late_count,
       if(count(t) < 6 OR min(t) = max(t), 1, late_count / early_count) AS time_trend
FROM (
    SELECT cohort, user_id, epoch_us(created_at) AS t,
           min(t) OVER (PARTITION BY cohort, user_id) AS earliest,
           max(t) OVER (PARTITION BY cohort, user_id) AS latest
    FROM clean_usage WHERE user_id IS NOT NULL
)
GROUP BY cohort, user_id
