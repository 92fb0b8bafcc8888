SELECT player_name, player_id, team, games_played, min, pts, reb, ast, stl, blk, fg3m
FROM {{primary_stint}}
WHERE player_name IS NOT NULL AND games_played >= 58
