WITH exact AS (
    SELECT *, avg(pts) OVER (series ROWS 4 PRECEDING) AS rolling_5_pts,
           avg(pts) OVER (series ROWS 9 PRECEDING) AS rolling_10_pts,
           avg(pts) OVER (series ROWS 14 PRECEDING) AS rolling_15_pts
    FROM {{lines_in_series}}
    WINDOW series AS (PARTITION BY player_name ORDER BY line_no)
)
SELECT player_name, row_number() OVER (PARTITION BY player_name ORDER BY line_no) AS point_no,
       game_date, game_id, pts, round(COLUMNS('^rolling_')::DECIMAL(38, 10), 1)::DOUBLE
FROM exact SEMI JOIN league_teams USING (team)
WHERE player_name IS NOT NULL
