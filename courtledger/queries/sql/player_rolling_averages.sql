WITH exact AS (
    SELECT player_name, player_id, team, game_date, game_id, pts, reb, ast,
           avg(COLUMNS('^(pts|reb|ast)$')) OVER (series ROWS 4 PRECEDING) AS "rolling_5_\1",
           avg(COLUMNS('^(pts|reb|ast)$')) OVER (series ROWS 9 PRECEDING) AS "rolling_10_\1",
           avg(COLUMNS('^(pts|reb|ast)$')) OVER (series ROWS 14 PRECEDING) AS "rolling_15_\1"
    FROM {{lines_in_series}}
    WINDOW series AS (PARTITION BY player_name ORDER BY line_no)
)
SELECT player_name, player_id, team, game_date, game_id, pts, reb, ast,
       round(COLUMNS('^rolling_')::DECIMAL(38, 10), 1)::DOUBLE
FROM exact
