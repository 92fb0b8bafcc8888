SELECT game_id, bool_or(origin = 'scoreboard') AS finished,
       count(*) FILTER (origin = 'box') AS box_rows,
       count(DISTINCT team) FILTER (origin = 'box') AS box_teams,
       count(player_id) - count(DISTINCT player_id) AS repeated_lines,
       count(*) FILTER (origin = 'shots') AS shot_rows,
       count(DISTINCT team) FILTER (origin = 'shots') AS shot_teams,
       CASE WHEN box_rows = 0 THEN 'no_lines'
            WHEN repeated_lines > 0 THEN 'repeated'
            WHEN box_teams <> 2 THEN 'not_two_teams'
            WHEN NOT finished THEN 'not_finished'
            WHEN shot_rows = 0 THEN 'no_shots'
            ELSE 'ok' END AS finding
FROM (
    SELECT 'scoreboard' AS origin, game_id FROM {{completed_games}}
    UNION ALL BY NAME SELECT 'box' AS origin, game_id, team, player_id FROM box_scores
    UNION ALL BY NAME SELECT 'shots' AS origin, game_id, team FROM shot_charts
)
GROUP BY game_id
