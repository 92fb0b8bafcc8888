SELECT 'box_scores' AS table_name, game_id, game_date, false AS added, pts AS control
FROM box_scores
UNION ALL
SELECT 'box_scores', game_id, game_date, true, pts
FROM {{clean_box_scores}} ANTI JOIN box_scores USING (game_id)
UNION ALL
SELECT 'game_summary', game_id, game_date, true, pts_paint FROM {{clean_game_summary}}
UNION ALL
SELECT 'shot_charts', game_id, game_date, false, shot_made FROM shot_charts
UNION ALL
SELECT 'shot_charts', game_id, game_date, true, shot_made
FROM {{clean_shots}} ANTI JOIN shot_charts USING (game_id)
