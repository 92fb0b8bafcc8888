SELECT * EXCLUDE (arrival_no) FROM {{accepted_lines}}
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY arrival_no) = 1
