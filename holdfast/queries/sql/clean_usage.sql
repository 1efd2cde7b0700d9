-- The typed usage log.
-- uses: readable_times, readable_numbers
SELECT cohort, user_id, generation_id, t.instant AS created_at, status,
       coalesce(c.number, 0) AS credit_cost, generation_type,
       CASE WHEN resolution IN ('480', '480p') THEN 1
            WHEN resolution IN ('720', '720p', '768') THEN 2
            WHEN resolution IN ('1080', '1080p') THEN 3
            ELSE 0 END AS resolution_rank,
       coalesce(d.number, 0) AS duration
FROM generations g
LEFT JOIN readable_times t ON t.text = g.created_at
LEFT JOIN readable_numbers c ON c.text = g.credit_cost
LEFT JOIN readable_numbers d ON d.text = g.duration
