SELECT player_id,
       row_number() OVER (
           PARTITION BY player_id
           ORDER BY lines.game_date DESC, game_id, team, opponent, min, fgm, fga, fg_pct,
                    fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, pts, reb, ast, stl, blk, tov
       ) AS game_no,
       lines.game_date, game_id, team, opponent, min, fgm, fga, fg_pct,
       fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, pts, reb, ast, stl, blk, tov
FROM {{lines_without_nan}} AS lines LEFT JOIN {{team_game_results}} USING (game_id, team)
WHERE player_id IS NOT NULL
