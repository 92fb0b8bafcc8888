SELECT cards.player_name, player_id, cards.team, profiles.team_name, profiles.position, jersey,
       profiles.headshot_url, games_played, min, pts, reb, ast, stl, blk, tov,
       fg_pct, fg3_pct, ft_pct, ts_pct, efg_pct, usg_pct, bpm_approx, vorp_approx, ws_approx, ortg,
       season_high_pts, season_high_reb, season_high_ast, season_high_stl, season_high_blk,
       std_pts, var_pts, cv_pts, std_reb, var_reb, cv_reb, std_ast, var_ast, cv_ast
FROM {{player_cards}} AS cards LEFT JOIN {{player_info}} AS profiles USING (player_id)
