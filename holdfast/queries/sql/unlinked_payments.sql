-- How many attempts reach no user.
SELECT cohort, if(failure_code IS NULL, 'paid', 'failed') AS outcome,
       count(*) AS attempts,
       count(user_id) AS own_user,
       count(*) FILTER (user_id IS NULL AND buyers > 0) AS linked,
       count(*) FILTER (user_id IS NULL AND buyers = 0) AS unlinked,
       count(*) FILTER (user_id IS NULL AND buyers > 1) AS ambiguous,
       unlinked / attempts AS unlinked_share,
       coalesce(sum(amount_in_usd)
           FILTER (user_id IS NULL AND buyers = 0 AND NOT isnan(amount_in_usd)), 0) AS unlinked_usd
FROM (
    SELECT *, (
        SELECT count(DISTINCT p.user_id) FROM purchases p
        WHERE p.cohort = a.cohort AND p.transaction_id = a.transaction_id
    ) AS buyers
    FROM payment_attempts a
)
GROUP BY 1, 2
