-- Each test user's three strongest reasons.
-- uses: shapley_values
SELECT user_id,
       (rank() OVER (PARTITION BY user_id ORDER BY contribution DESC, feature_index))::INT
           AS reason_rank,
       feature, contribution,
       replace(reason_template, '{value}', CASE value_format
           WHEN 'pct' THEN printf('%.0f%%', 100 * value)
           WHEN 'int' THEN trunc(value)::BIGINT::TEXT
           WHEN 'dp0' THEN printf('%.0f', value)
           WHEN 'dp1' THEN printf('%.1f', value)
           WHEN 'dp2' THEN printf('%.2f', value)
           ELSE '{value}' END) AS reason
FROM shapley_values JOIN feature_catalog USING (feature, feature_index)
WHERE cohort = 'test' AND contribution > 0 AND value_format != 'none'
QUALIFY reason_rank <= 3
