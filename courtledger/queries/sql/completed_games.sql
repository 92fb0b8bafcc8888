SELECT gameid AS game_id, game_date, gameet AS game_date_est
FROM {{read_scoreboard}}
WHERE gamestatus = 3
QUALIFY row_number() OVER (PARTITION BY gameid ORDER BY game_date, arrival_no) = 1
