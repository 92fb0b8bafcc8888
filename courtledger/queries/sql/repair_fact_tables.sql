WITH keys AS (
    SELECT 'box_scores' AS table_name, game_id, count(*) AS size,
           count(DISTINCT lines) AS versions, min(game_date) AS kept_date
    FROM {{lines_without_nan}} AS lines
    GROUP BY game_id, player_id
    UNION ALL
    SELECT 'shot_charts', game_id, count(*), count(DISTINCT shots), min(game_date)
    FROM shot_charts AS shots
    GROUP BY game_id, player_id, loc_x, loc_y, period, minutes_remaining, seconds_remaining
)
SELECT table_name, game_id, count(*) AS row_count, sum(size - 1)::BIGINT AS rows_removed,
       count(*) FILTER (versions > 1) AS conflicting_keys, max(kept_date) AS last_game_date
FROM keys
GROUP BY ALL
