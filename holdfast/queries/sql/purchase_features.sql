-- Each user's purchase features.
SELECT cohort, user_id,
       count(transaction_id) AS total_purchases,
       coalesce(sum(amount), 0) AS lifetime_spend,
       avg(amount) AS avg_purchase,
       count(*) FILTER (purchase_type = 'Subscription Create') AS sub_creates,
       count(*) FILTER (purchase_type = 'Subscription Update') AS sub_updates,
       count(*) FILTER (purchase_type = 'Credits package') AS credit_packs
FROM (
    SELECT *, if(isnan(purchase_amount_dollars), NULL, purchase_amount_dollars) AS amount
    FROM purchases
)
WHERE user_id IS NOT NULL
GROUP BY cohort, user_id
