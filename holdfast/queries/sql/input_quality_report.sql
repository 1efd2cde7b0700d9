-- Dropped, doubled and defaulted rows per source table.
-- uses: readable_times, readable_numbers
WITH checked AS (
    SELECT 'user_roster' AS table_name, cohort, user_id, [user_id, churn_status] AS content,
           cohort = 'train'
           AND coalesce(churn_status, '') NOT IN ('not_churned', 'vol_churn', 'invol_churn') AS bad
    FROM user_roster
    UNION ALL
    SELECT 'generations', cohort, user_id, [*COLUMNS(* EXCLUDE loaded_at)],
           created_at IS NOT NULL AND created_at NOT IN (SELECT text FROM readable_times)
           OR credit_cost IS NOT NULL AND credit_cost NOT IN (SELECT text FROM readable_numbers)
           OR duration IS NOT NULL AND duration NOT IN (SELECT text FROM readable_numbers)
    FROM generations
    UNION ALL
    SELECT 'subscriptions', cohort, user_id, [*COLUMNS(* EXCLUDE row_seq)],
           subscription_start_date IS NOT NULL
           AND subscription_start_date NOT IN (SELECT text FROM readable_times)
    FROM subscriptions
    UNION ALL
    SELECT 'purchases', cohort, user_id,
           [user_id, transaction_id, purchase_type, (purchase_amount_dollars + 0)::TEXT],
           coalesce(isnan(purchase_amount_dollars), true)
    FROM purchases
    UNION ALL
    SELECT 'payment_attempts', cohort, user_id,
           [(amount_in_usd + 0)::TEXT, *COLUMNS(* EXCLUDE (loaded_at, amount_in_usd))],
           coalesce(isnan(amount_in_usd), true)
    FROM payment_attempts
    UNION ALL
    SELECT 'quiz_answers', cohort, user_id, [*COLUMNS(* EXCLUDE row_seq)],
           coalesce(frustration, first_feature, flow_type, experience, usage_plan, role, source,
                    team_size) IS NULL
    FROM quiz_answers
), ids AS (
    SELECT DISTINCT table_name, cohort, user_id FROM checked
)
SELECT c.table_name, c.cohort, count(*) AS row_count,
       count(*) - count(c.user_id) AS null_user_rows,
       count(*) - count(DISTINCT content) AS repeated_rows,
       count(DISTINCT c.user_id) AS users,
       count(DISTINCT c.user_id) - count(DISTINCT listed.user_id) AS unlisted_users,
       count(DISTINCT other.user_id) AS shared_users,
       count(*) FILTER (bad) AS bad_value_rows
FROM checked c
LEFT JOIN ids listed
    ON listed.table_name = 'user_roster' AND listed.cohort = c.cohort AND listed.user_id = c.user_id
LEFT JOIN ids other
    ON other.table_name = c.table_name AND other.cohort != c.cohort AND other.user_id = c.user_id
GROUP BY c.table_name, c.cohort
