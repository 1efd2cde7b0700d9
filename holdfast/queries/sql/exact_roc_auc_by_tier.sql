-- The exact ROC-AUC per stage and plan tier (-1 for all), which the binned version estimates.
-- uses: stage_scores, feature_table
SELECT stage, plan_tier,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY stage, plan_tier ORDER BY score)
              + (count(*) OVER (PARTITION BY stage, plan_tier, score) - 1) / 2 AS mid_rank
    FROM (
        SELECT stage, label, score, unnest([plan_tier, -1]) AS plan_tier
        FROM stage_scores JOIN feature_table USING (cohort, user_id)
    )
)
GROUP BY stage, plan_tier
