-- Each test user's payment recovery plan.
-- uses: test_features, loyalty_discount
SELECT user_id, discount_pct, count(*)::INT AS step_count,
       string_agg(replace(wording, '{value}', discount_pct::TEXT), ' ' ORDER BY step)
           AS recommended_action
FROM (
    SELECT user_id, discount_pct, unnest(range(6)) AS step, unnest([
        'recovery.retry',
        if(card_country_mismatch = 1, 'recovery.update_card', NULL),
        if(has_prepaid = 1, 'recovery.switch_card', NULL),
        if(bank_country_tier < 1, 'recovery.other_method', NULL),
        if(has_secure_fail = 1, 'recovery.finish_3ds', NULL),
        'recovery.discount'
    ]) AS wording_key
    FROM test_features JOIN loyalty_discount USING (user_id)
)
JOIN wordings USING (wording_key)
GROUP BY user_id, discount_pct
