-- Every attempt with all its columns, once per user that it reaches.
SELECT *, 'own' AS link FROM payment_attempts WHERE user_id IS NOT NULL
UNION ALL
SELECT a.* REPLACE (b.user_id AS user_id), if(b.user_id IS NULL, 'none', 'purchase')
FROM payment_attempts a
LEFT JOIN (
    SELECT DISTINCT cohort, transaction_id, user_id FROM purchases WHERE user_id IS NOT NULL
) b ON b.cohort = a.cohort AND b.transaction_id = a.transaction_id
WHERE a.user_id IS NULL
