WITH polls_of_the_day AS (FROM scoreboard_feed WHERE game_date = DATE '2026-04-02'),
later_lines AS (WITH scoreboard_feed AS (FROM polls_of_the_day) FROM {{load_box_scores}}),
later_shots AS (WITH scoreboard_feed AS (FROM polls_of_the_day) FROM {{load_shots}})
SELECT 'before' AS stage, * FROM {{player_answers}}
UNION ALL
SELECT 'after', * FROM (
    WITH box_scores AS (FROM later_lines), shot_charts AS (FROM later_shots) FROM {{player_answers}}
)
