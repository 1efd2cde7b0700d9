-- Attempts with their users.
-- uses: linked_attempts
SELECT cohort, transaction_id, user_id, link, amount_in_usd, failure_code, billing_address_country
FROM linked_attempts
