WITH months AS (
    SELECT player_id,
           unnest(generate_series(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS day
    FROM (SELECT DISTINCT player_id FROM {{player_shots}})
)
SELECT player_id, strftime(day, '%Y-%m') AS month, strftime(day, '%b %Y') AS month_label,
       EXISTS (
           FROM shot_charts AS shots
           WHERE shots.player_id = months.player_id AND date_trunc('month', game_date) = day
       ) AS has_data
FROM months
