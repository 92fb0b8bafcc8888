SELECT 'player_id' AS list_name, player_id::VARCHAR AS option_text,
       row_number() OVER (ORDER BY player_id) AS place
FROM box_scores WHERE player_id IS NOT NULL GROUP BY player_id
UNION ALL
SELECT 'player_name', player_name, row_number() OVER (ORDER BY player_name)
FROM box_scores SEMI JOIN league_teams USING (team)
WHERE player_name IS NOT NULL GROUP BY player_name
UNION ALL
SELECT 'team_name', team_name, row_number() OVER (ORDER BY team_name)
FROM league_teams SEMI JOIN {{team_game_results}} USING (team) GROUP BY team_name
UNION ALL
SELECT 'zone', shot_zone_basic, row_number() OVER (ORDER BY shot_zone_basic)
FROM shot_charts WHERE shot_zone_basic IS NOT NULL GROUP BY shot_zone_basic
