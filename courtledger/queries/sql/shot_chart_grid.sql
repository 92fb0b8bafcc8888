SELECT player_id, floor(loc_x / 20)::BIGINT AS cell_x, floor(loc_y / 20)::BIGINT AS cell_y,
       count(*) AS attempts,
       count(*) FILTER (shot_made = 1) AS makes, count(*) FILTER (shot_made = 0) AS misses
FROM {{player_shots}}
WHERE abs(loc_x) <= 250 AND loc_y BETWEEN -47 AND 422
GROUP BY ALL
