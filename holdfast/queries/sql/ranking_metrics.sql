-- ROC-AUC from the positives' mean rank; average precision as their mean precision.
-- uses: stage_scores
SELECT stage, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM (VALUES ('churn'), ('type')) grid(stage)
LEFT JOIN (
    SELECT *, avg(label) OVER (PARTITION BY stage ORDER BY score DESC) AS precision_here,
           rank() OVER (PARTITION BY stage ORDER BY score)
           + (count(*) OVER (PARTITION BY stage, score) - 1) / 2 AS mid_rank
    FROM stage_scores
) USING (stage)
GROUP BY stage
