SELECT stat,
       row_number() OVER (
           PARTITION BY stat ORDER BY per_game DESC, games_played DESC, player_name
       ) AS place,
       player_name, player_id, team, games_played, per_game
FROM {{qualified_players}} UNPIVOT (per_game FOR stat IN (pts, reb, ast, fg3m, stl, blk))
QUALIFY place <= 5
