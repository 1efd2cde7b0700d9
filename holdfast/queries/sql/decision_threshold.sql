-- The churn cut, from fully sorted lists of scores.
-- uses: labelled_scores, score_users, training_constants
SELECT n AS holdout_users, m AS test_users, p AS churn_prior,
       printf('%.4f', holdout[least(floor(n * (1 - p))::BIGINT, n - 1) + 1])::DOUBLE
           AS holdout_threshold,
       if(p IS NULL, NULL, test[least(floor(m * p)::BIGINT, m - 1) + 1]) AS cohort_threshold,
       greatest(holdout_threshold, cohort_threshold) AS threshold
FROM (SELECT churn_prior AS p FROM training_constants)
POSITIONAL JOIN (
    SELECT count(*) AS n, list(churn_prob ORDER BY churn_prob) AS holdout FROM labelled_scores
)
POSITIONAL JOIN (
    SELECT count(*) AS m, list(churn_prob ORDER BY churn_prob DESC) AS test
    FROM score_users WHERE cohort = 'test'
)
