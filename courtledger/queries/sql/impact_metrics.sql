SELECT player_name, player_id, team, games_played, bpm_approx, vorp_approx, ws_approx
FROM {{player_advanced_stats}}
