-- True against predicted type.
-- uses: labelled_scores, decision_threshold
WITH grid AS (
    SELECT actual, unnest(['not_churned', 'vol_churn', 'invol_churn']) AS predicted
    FROM (SELECT unnest(['not_churned', 'vol_churn', 'invol_churn']) AS actual)
), cells AS (
    SELECT actual, predicted, count(user_id) AS users,
           sum(users) OVER (PARTITION BY actual) AS members,
           users / greatest(members, 1) AS r,
           users / greatest(sum(users) OVER (PARTITION BY predicted), 1) AS p
    FROM grid LEFT JOIN (
        SELECT user_id, churn_status AS actual,
               if(churn_prob >= (SELECT holdout_threshold FROM decision_threshold),
                  if(invol_prob > 0.5, 'invol_churn', 'vol_churn'), 'not_churned') AS predicted
        FROM labelled_scores
    ) USING (actual, predicted)
    GROUP BY actual, predicted
)
SELECT actual, predicted, users, r AS share_of_actual, p AS share_of_predicted,
       sum(if(actual = predicted AND users > 0, members * 2 * p * r / (p + r), 0)) OVER ()
           / greatest(sum(users) OVER (), 1) AS weighted_f1
FROM cells
