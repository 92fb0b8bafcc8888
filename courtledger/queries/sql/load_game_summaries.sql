FROM {{clean_game_summary}}
