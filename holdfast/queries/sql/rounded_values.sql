-- Feature values in long form, rounded to six decimals with halves to even.
-- uses: feature_values
SELECT cohort, user_id, feature,
       (floor(millionths) + CASE WHEN millionths - floor(millionths) > 0.5 THEN 1
                                 WHEN millionths - floor(millionths) < 0.5 THEN 0
                                 ELSE abs(floor(millionths)) % 2 END)::DOUBLE / 1e6 AS value
FROM (SELECT *, value::TEXT::DECIMAL(30, 18) * 1000000 AS millionths FROM feature_values)
