SELECT arrival_no, file_name, cells[1] AS game_id, cells[2]::DATE AS game_date,
       cells[3]::BIGINT AS player_id, cells[4] AS player_name,
       cells[5]::BIGINT AS team_id, cells[6] AS team_name, cells[7]::BIGINT AS period,
       cells[8]::BIGINT AS minutes_remaining, cells[9]::BIGINT AS seconds_remaining,
       cells[10] AS event_type, cells[11] AS action_type, cells[12] AS shot_type,
       cells[13] AS shot_zone_basic, cells[14] AS shot_zone_area, cells[15] AS shot_zone_range,
       cells[16]::BIGINT AS shot_distance, cells[17]::BIGINT AS loc_x, cells[18]::BIGINT AS loc_y,
       cells[19]::BIGINT AS shot_made_flag, cells[20] AS season, cells[21] AS season_type
FROM {{checked_shot_lines}}
WHERE reason IS NULL
