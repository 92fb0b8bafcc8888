SELECT DISTINCT game_id, game_date, team, team_id
FROM {{clean_box_scores}} JOIN league_teams USING (team)
