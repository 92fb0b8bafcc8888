SELECT game_id, game_date, team, shot_zone_basic, shot_zone_area, shot_zone_range, shot_type,
       count(*) AS attempts, sum(shot_made)::BIGINT AS makes,
       round((makes / attempts)::DECIMAL(38, 12), 3)::DOUBLE AS fg_pct
FROM shot_charts
GROUP BY 1, 2, 3, 4, 5, 6, 7
