SELECT *, row_number() OVER (
              PARTITION BY player_name ORDER BY game_date, game_id, player_id, team, pts, reb, ast
          ) AS line_no
FROM box_scores
