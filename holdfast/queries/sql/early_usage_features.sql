-- Usage features over the first 14 days of each subscription.
-- uses: clean_usage, first_subscription
WITH requests AS (
    SELECT u.*,
           created_at >= subscribed_at AND created_at < subscribed_at + INTERVAL 336 HOUR AS kept
    FROM clean_usage u JOIN first_subscription USING (cohort, user_id)
), early AS (
    SELECT cohort, user_id,
           count(generation_id) AS gen_count,
           count(*) FILTER (status = 'completed') AS completed_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           count(*) FILTER (status = 'nsfw') AS nsfw_count,
           completed_count / greatest(gen_count, 1) AS completion_rate,
           nsfw_count / greatest(gen_count, 1) AS nsfw_rate,
           failed_count / greatest(gen_count, 1) AS fail_rate_gen,
           avg(credit_cost) AS avg_credit_cost,
           sum(credit_cost) AS total_credits,
           count(DISTINCT generation_type) AS unique_models,
           if(count(*) < 6, 1, ceil(count(*) / 2) / floor(count(*) / 2)) AS gen_trend,
           (1.5::DOUBLE * nsfw_count + failed_count) / greatest(gen_count, 1) AS frustration_score,
           avg(resolution_rank) AS avg_resolution,
           max(resolution_rank) AS max_resolution,
           avg(duration) AS avg_duration,
           max(duration) AS max_duration
    FROM requests WHERE kept GROUP BY cohort, user_id
), outside AS (
    SELECT cohort, user_id, count(*) AS outside_rows
    FROM requests WHERE kept IS NOT TRUE GROUP BY cohort, user_id
)
SELECT cohort, user_id, coalesce(COLUMNS(* EXCLUDE (cohort, user_id)), 0)
FROM (SELECT cohort, user_id FROM first_subscription WHERE subscribed_at IS NOT NULL)
LEFT JOIN early USING (cohort, user_id)
LEFT JOIN outside USING (cohort, user_id)
