-- The outcome of every possible cut.
-- uses: stage_scores
SELECT stage, margin, threshold, tp, fp, tp / (tp + fp) AS precision,
       tp / greatest(positives, 1) AS recall, fp / greatest(negatives, 1) AS false_positive_rate,
       if(tp = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM (
    SELECT DISTINCT stage, margin, score AS threshold,
           count(*) FILTER (label = 1) OVER flagged AS tp,
           count(*) FILTER (label = 0) OVER flagged AS fp,
           count(*) FILTER (label = 1) OVER whole AS positives,
           count(*) FILTER (label = 0) OVER whole AS negatives
    FROM stage_scores
    WINDOW whole AS (PARTITION BY stage), flagged AS (PARTITION BY stage ORDER BY margin DESC)
)
