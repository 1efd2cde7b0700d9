-- The feature table in long form.
-- uses: feature_table
SELECT cohort, user_id, feature, feature_index, value
FROM (
    UNPIVOT (
        SELECT cohort, user_id, COLUMNS(* EXCLUDE (cohort, user_id, churn_status))::DOUBLE
        FROM feature_table
    ) ON COLUMNS(* EXCLUDE (cohort, user_id)) INTO NAME feature VALUE value
)
JOIN feature_catalog USING (feature)
