SELECT player_name, player_id, team, games_played, pts, reb, ast, stl, blk, tov,
       ts_pct, efg_pct, ast_ratio, tov_ratio, three_pt_rate, ft_rate, pts_per_shot
FROM {{player_advanced_stats}}
