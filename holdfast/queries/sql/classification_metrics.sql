-- Precision, recall and F1 per class and averaged.
-- uses: stage_scores, decision_threshold
WITH predictions AS (
    SELECT stage, label,
           if(stage = 'churn', score >= (SELECT holdout_threshold FROM decision_threshold),
              score > 0.5)::INT AS predicted
    FROM stage_scores
), classes AS (
    SELECT stage, class, count(*) FILTER (label = class) AS members,
           count(*) FILTER (label = class AND predicted = class) AS hits,
           hits / greatest(count(*) FILTER (predicted = class), 1) AS p,
           hits / greatest(members, 1) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (VALUES ('churn', 0), ('churn', 1), ('type', 0), ('type', 1)) grid(stage, class)
    LEFT JOIN predictions USING (stage)
    GROUP BY stage, class
), stages AS (
    SELECT stage, sum(members)::BIGINT AS total, sum(hits) / greatest(total, 1) AS accuracy
    FROM classes GROUP BY stage
), lines AS (
    SELECT stage, 'class_' || class AS line, p, r, f, members FROM classes
    UNION ALL SELECT stage, 'macro', avg(p), avg(r), avg(f), NULL FROM classes GROUP BY stage
    UNION ALL
    SELECT stage, 'weighted', sum(p * members) / greatest(sum(members), 1),
           sum(r * members) / greatest(sum(members), 1),
           sum(f * members) / greatest(sum(members), 1), NULL
    FROM classes GROUP BY stage
)
SELECT stage, line, p AS precision, r AS recall, f AS f1, coalesce(members, total) AS support,
       accuracy
FROM lines JOIN stages USING (stage)
