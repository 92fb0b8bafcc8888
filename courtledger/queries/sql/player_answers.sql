WITH requested AS (
    SELECT DISTINCT player_id FROM page_selections
    WHERE page_name = 'Player Profile' AND player_id IS NOT NULL
),
logs AS (
    SELECT player_id, count(*) AS games, sum(pts) AS points,
           max(game_id) FILTER (game_no = 1) AS last_game_id,
           max(opponent) FILTER (game_no = 1) AS last_opponent
    FROM {{player_game_log}} GROUP BY player_id
),
charts AS (
    SELECT player_id, count(*) AS shots, sum(shot_made) AS made, max(game_date) AS last_shot_date
    FROM shot_charts GROUP BY player_id
)
SELECT player_id, coalesce(games, 0) AS game_rows, coalesce(points, 0)::BIGINT AS total_pts,
       last_game_id, last_opponent,
       coalesce(shots, 0) AS shot_rows, coalesce(made, 0)::BIGINT AS makes, last_shot_date
FROM requested LEFT JOIN logs USING (player_id) LEFT JOIN charts USING (player_id)
