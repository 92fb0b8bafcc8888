SELECT * FROM {{completed_games}} WHERE game_id NOT IN (SELECT game_id FROM box_scores)
