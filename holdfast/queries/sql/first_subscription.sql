-- Each user's first subscription row, with its start as an instant.
-- uses: readable_times
SELECT s.*, t.instant AS subscribed_at
FROM subscriptions s LEFT JOIN readable_times t ON t.text = s.subscription_start_date
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cohort, user_id ORDER BY row_seq) = 1
