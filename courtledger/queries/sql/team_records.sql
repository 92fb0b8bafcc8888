SELECT team, team_name, conference, division, logo_url, games_played, wins, losses, win_pct,
       avg_pts, avg_pts_allowed, avg_point_diff, avg_reb, avg_ast, avg_stl, avg_blk, avg_tov,
       fg_pct, fg3_pct, ft_pct
FROM {{result_means}} LEFT JOIN {{team_info}} USING (team)
WHERE month IS NULL AND opponent IS NULL
