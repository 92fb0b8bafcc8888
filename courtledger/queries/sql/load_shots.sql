FROM shot_charts
UNION ALL
FROM {{clean_shots}} ANTI JOIN shot_charts USING (game_id)
