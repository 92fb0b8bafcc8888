WITH lines AS (
    SELECT game_id, team, player_id, sum(fga) AS fga, sum(fgm) AS fgm
    FROM box_scores SEMI JOIN shot_charts USING (game_id, team) GROUP BY ALL
), charted AS (
    SELECT game_id, team, player_id, count(*) AS attempts, sum(shot_made) AS makes
    FROM shot_charts GROUP BY ALL
)
SELECT game_id, team, player_id,
       coalesce(fga, 0)::BIGINT AS box_fga, coalesce(fgm, 0)::BIGINT AS box_fgm,
       coalesce(attempts, 0) AS chart_attempts, coalesce(makes, 0)::BIGINT AS chart_makes
FROM lines FULL JOIN charted USING (game_id, team, player_id)
WHERE player_id IS NOT NULL AND (box_fga <> chart_attempts OR box_fgm <> chart_makes)
