SELECT team, month, row_number() OVER (PARTITION BY team ORDER BY month) AS month_no,
       games_played, wins, losses, avg_pts, avg_pts_allowed, avg_point_diff, fg_pct, fg3_pct
FROM {{team_monthly_stats}} SEMI JOIN league_teams USING (team)
