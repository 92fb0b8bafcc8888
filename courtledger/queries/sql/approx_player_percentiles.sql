SELECT player_name, stat, per_game,
       cume_dist() OVER (PARTITION BY stat ORDER BY per_game) AS percentile
FROM {{primary_stint}} UNPIVOT (per_game FOR stat IN (pts, reb, ast, stl, blk))
WHERE player_name IS NOT NULL
