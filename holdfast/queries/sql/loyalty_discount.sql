-- Each test user's loyalty and discount.
-- uses: test_features, training_constants
SELECT user_id, a * 0.45::DOUBLE + b * 0.35::DOUBLE + c * 0.20::DOUBLE AS loyalty,
       round_even(10 + loyalty * 30, 0)::INT AS discount_pct
FROM (
    SELECT user_id, (least(plan_tier, 4) - 1) / 3 AS a,
           least(total_purchases / (SELECT purchase_ceiling FROM training_constants), 1) AS b,
           least(total_credits / 50000, 1) AS c
    FROM test_features
)
