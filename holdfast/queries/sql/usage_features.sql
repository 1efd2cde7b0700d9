-- Each user's usage features.
-- uses: clean_usage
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
FROM clean_usage
WHERE user_id IS NOT NULL
GROUP BY cohort, user_id
