WITH polls_of_the_day AS (FROM scoreboard_feed WHERE game_date = DATE '2026-04-02')
SELECT 'before' AS stage, * FROM (
    WITH scoreboard_feed AS (FROM polls_of_the_day WHERE false),
    game_summary AS {{clean_game_summary}},
    league_standings AS (FROM {{refresh_standings}} WHERE false)
    FROM {{catalog_totals}}
)
UNION ALL
SELECT 'after', * FROM (
    WITH scoreboard_feed AS (FROM polls_of_the_day),
    game_summary AS {{clean_game_summary}},
    league_standings AS {{refresh_standings}},
    loaded_lines AS {{load_box_scores}},
    loaded_shots AS {{load_shots}}
    FROM (
        WITH box_scores AS (FROM loaded_lines), shot_charts AS (FROM loaded_shots)
        FROM {{catalog_totals}}
    )
)
