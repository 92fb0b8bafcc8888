SELECT player_name, unnest(range(6)) AS point_no,
       unnest(['pts', 'reb', 'ast', 'stl', 'blk', 'pts']) AS stat,
       unnest([pts, reb, ast, stl, blk, pts]) AS per_game
FROM {{primary_stint}}
WHERE player_name IS NOT NULL
