SELECT player_name, player_id, team, games_played, usg_pct, ortg, drtg
FROM {{player_advanced_stats}}
