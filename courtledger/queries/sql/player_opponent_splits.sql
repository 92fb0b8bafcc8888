SELECT player_id,
       row_number() OVER (
           PARTITION BY player_id ORDER BY avg_pts DESC, opponent, team, player_name
       ) AS place,
       player_name, team, opponent, games_played, avg_pts, avg_reb, avg_ast, avg_fg_pct
FROM {{player_vs_opponent}}
WHERE player_id IS NOT NULL AND opponent IN (SELECT team FROM league_teams)
