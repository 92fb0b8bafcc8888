WITH loaded_lines AS {{load_box_scores}}
SELECT request_second::BIGINT AS request_second, built_second::BIGINT AS built_second,
       game_id, game_date, team, team_pts, opponent, opponent_pts, result
FROM (
    SELECT unnest([0, 1800]) AS request_second, 0 AS built_second, * FROM {{league_game_results}}
    UNION ALL
    SELECT 5400, 5400, * FROM (WITH box_scores AS (FROM loaded_lines) FROM {{league_game_results}})
)
