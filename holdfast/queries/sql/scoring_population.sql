-- Which test users get scored.
WITH on_list AS (
    SELECT user_id FROM user_roster WHERE cohort = 'test' AND user_id IS NOT NULL
), seen AS (
    SELECT user_id FROM generations WHERE cohort = 'test' AND user_id IS NOT NULL
    UNION SELECT user_id FROM subscriptions WHERE cohort = 'test' AND user_id IS NOT NULL
)
SELECT user_id, user_id IN (FROM on_list) AS listed, user_id IN (FROM seen) AS inferred,
       if(EXISTS (FROM on_list), user_id IN (FROM on_list), user_id IN (FROM seen)) AS scored
FROM (FROM on_list UNION FROM seen)
