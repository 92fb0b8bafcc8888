SELECT team, opponent,
       row_number() OVER (
           PARTITION BY team, opponent ORDER BY game_date DESC, game_id, team_pts, opponent_pts
       ) AS meeting_no,
       game_date, game_id, team_pts, opponent_pts, result
FROM {{league_game_results}}
