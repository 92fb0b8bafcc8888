SELECT team, team_name, logo_url, count(DISTINCT game_id) AS games_played,
       round(avg(COLUMNS(* EXCLUDE (game_id, game_date, team, team_name, logo_url)))
             ::DECIMAL(38, 10), 1)::DOUBLE AS "avg_\0"
FROM {{clean_game_summary}}
LEFT JOIN (SELECT team, team_name, logo_url FROM {{team_info}}) USING (team)
GROUP BY team, team_name, logo_url
