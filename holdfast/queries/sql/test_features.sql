-- The test users' features.
-- uses: feature_table
FROM feature_table WHERE cohort = 'test'
