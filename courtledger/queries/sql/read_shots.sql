SELECT * FROM shot_feed JOIN {{game_teams}} USING (game_id, game_date, team_id)
WHERE season = '2025-26' AND season_type = 'Regular Season'
