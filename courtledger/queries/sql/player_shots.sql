SELECT player_id, game_date, loc_x, loc_y, shot_made, shot_zone_basic, shot_type
FROM shot_charts
WHERE player_id IS NOT NULL
