-- Requests, outcomes and credits per cohort, day and model.
-- uses: clean_usage
SELECT cohort, created_at::DATE AS event_day, coalesce(generation_type, '') AS model,
       count(*) AS requests,
       count(*) FILTER (status = 'completed') AS completed_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(*) FILTER (status = 'nsfw') AS nsfw_count,
       sum(credit_cost) AS total_credits
FROM clean_usage
WHERE created_at IS NOT NULL
GROUP BY ALL
