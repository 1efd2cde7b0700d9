-- Predicted and observed churn per score decile.
-- uses: labelled_scores
SELECT decile, count(*) AS users, sum(churned)::BIGINT AS churners,
       min(churn_prob) AS min_prob, avg(churn_prob) AS avg_prob, avg(churned) AS churn_rate,
       avg(churned) / nullif((SELECT avg(churned) FROM labelled_scores), 0) AS lift,
       sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS captured_share
FROM (
    SELECT *, (10 * (row_number() OVER (ORDER BY churn_prob DESC, user_id) - 1)
               // count(*) OVER () + 1)::INT AS decile
    FROM labelled_scores
)
GROUP BY decile
