FROM {{read_player_profiles}} SEMI JOIN box_scores USING (player_id)
