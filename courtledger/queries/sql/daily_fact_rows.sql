WITH polls_of_the_day AS (FROM scoreboard_feed WHERE game_date = DATE '2026-04-02')
FROM (WITH scoreboard_feed AS (FROM polls_of_the_day) FROM {{loaded_fact_rows}})
WHERE game_date = DATE '2026-04-02'
