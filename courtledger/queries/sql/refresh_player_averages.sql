WITH polls_of_the_day AS (FROM scoreboard_feed WHERE game_date = DATE '2026-04-02')
SELECT player_name, player_id, team, count(DISTINCT game_id) AS games_played,
       count(DISTINCT game_id) FILTER (game_id NOT IN (SELECT game_id FROM box_scores))
           AS games_added,
       round((avg(min) FILTER (min::TEXT NOT LIKE '%nan'))::DECIMAL(38, 10), 1)::DOUBLE AS min,
       round(avg(COLUMNS('^(pts|reb|ast)$'))::DECIMAL(38, 10), 1)::DOUBLE
FROM (WITH scoreboard_feed AS (FROM polls_of_the_day) FROM {{load_box_scores}})
GROUP BY player_name, player_id, team
