SELECT player_name, player_id, team, games_played,
       min, pts, reb, ast, stl, blk, tov, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct
FROM {{stint_means}} SEMI JOIN league_teams USING (team)
QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY games_played DESC, player_id, team) = 1
