SELECT team, team_name, conference, logo_url, month, games_played, wins, losses,
       avg_pts, avg_pts_allowed, avg_point_diff, avg_reb, avg_ast, avg_tov, fg_pct, fg3_pct
FROM {{result_means}} LEFT JOIN {{team_info}} USING (team)
WHERE month IS NOT NULL
