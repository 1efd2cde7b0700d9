-- Each test user's profile.
-- uses: cohort_users, first_quiz
SELECT user_id,
       lower(regexp_replace(coalesce(role, ''),
                            '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')) AS role,
       lower(regexp_replace(coalesce(experience, ''),
                            '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')) AS experience,
       coalesce(first_feature, '') AS first_feature,
       coalesce(models, []) AS used_models
FROM cohort_users
LEFT JOIN first_quiz USING (cohort, user_id)
LEFT JOIN (
    SELECT cohort, user_id, list_sort(list(DISTINCT generation_type)) AS models
    FROM generations WHERE generation_type IS NOT NULL GROUP BY ALL
) USING (cohort, user_id)
WHERE cohort = 'test'
