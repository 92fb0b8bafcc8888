SELECT player_name, player_id, team, opponent, count(*) AS games_played,
       round(avg(COLUMNS('^(pts|reb|ast|stl|blk)$'))::DECIMAL(38, 10), 1)::DOUBLE AS "avg_\1",
       round(avg(min)::DECIMAL(38, 10), 1)::DOUBLE AS avg_min,
       round(avg(fg_pct)::DECIMAL(38, 12), 3)::DOUBLE AS avg_fg_pct
FROM {{lines_without_nan}} JOIN {{team_game_results}} USING (game_id, team)
GROUP BY player_name, player_id, team, opponent
