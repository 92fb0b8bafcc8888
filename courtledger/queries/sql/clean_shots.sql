SELECT * EXCLUDE (arrival_no, landed_at, season, season_type) RENAME (shot_made_flag AS shot_made)
FROM {{read_shots}}
QUALIFY row_number() OVER (
    PARTITION BY game_id, player_id, loc_x, loc_y, period, minutes_remaining, seconds_remaining
    ORDER BY arrival_no
) = 1
