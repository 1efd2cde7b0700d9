-- Each user's first quiz as features.
-- uses: first_quiz
SELECT cohort, user_id,
       if(frustration IN ('high-cost', 'High cost of top models'), 1, 0) AS quiz_high_cost,
       if(frustration IN ('hard-prompt', 'Hard to prompt', 'confusing', 'AI is confusing to me'),
          1, 0) AS quiz_hard_prompt,
       if(frustration IN ('inconsistent', 'Inconsistent results'), 1, 0) AS quiz_inconsistent,
       if(frustration IN ('limited', 'Limited generations'), 1, 0) AS quiz_limited,
       if(experience = 'beginner', 1, 0) AS is_beginner,
       if(experience IN ('advanced', 'expert'), 1, 0) AS is_expert,
       if(flow_type = 'invited', 1, 0) AS is_invited,
       if(flow_type = 'personal', 1, 0) AS is_personal,
       if(usage_plan = 'limited', 1, 0) AS usage_limited,
       if(regexp_matches(first_feature, '[Vv]ideo|[Cc]inema|[Cc]ommercial|[Vv]iral'), 1, 0)
           AS wants_video,
       if(regexp_matches(role, '[Ff]ilm|[Cc]inema|[Cc]reator|[Dd]irector'), 1, 0)
           AS is_filmmaker_role,
       if(source = 'youtube', 1, 0) AS from_youtube,
       if(source = 'twitter', 1, 0) AS from_twitter,
       if(source = 'instagram', 1, 0) AS from_instagram,
       CASE team_size WHEN 'small' THEN 3 WHEN 'growing' THEN 10 WHEN 'midsize' THEN 30
                      WHEN 'enterprise' THEN 100 ELSE 1 END AS team_size_num
FROM first_quiz
