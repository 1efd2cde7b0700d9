-- Each test user's re-engagement message. The goal is filled in last, as it is free text.
-- uses: user_profiles, recommend_models, test_features
WITH users AS (
    SELECT *, (SELECT map(list(wording_key), list(wording)) FROM wordings) AS words
    FROM user_profiles JOIN recommend_models USING (user_id) JOIN test_features USING (user_id)
), parts AS (
    SELECT user_id,
           concat_ws(' / ',
               model_1 || ' (' || coalesce(words['model.' || model_1], model_1) || ')',
               model_2 || ' (' || coalesce(words['model.' || model_2], model_2) || ')') AS offers,
           CASE WHEN model_1 IS NOT NULL THEN replace(
               replace(words[if(first_feature = '', 'engage.explore', 'engage.goal')],
                       '{models}', offers),
               '{goal}', coalesce(words['goal.' || first_feature], first_feature)) END AS opening,
           CASE WHEN nsfw_rate > 0.3::DOUBLE THEN replace(
                    words['engage.blocked'], '{value}', printf('%.0f%%', 100 * nsfw_rate))
                WHEN completion_rate < 0.5 AND gen_count > 5 THEN replace(
                    words['engage.prompts'], '{value}', printf('%.0f%%', 100 * completion_rate))
           END AS advice,
           words['engage.generic'] AS generic
    FROM users
)
SELECT user_id, coalesce(opening || ' | ' || advice, opening, advice, generic) AS recommended_action
FROM parts
