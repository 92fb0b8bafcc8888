FROM box_scores
UNION ALL
FROM {{clean_box_scores}} ANTI JOIN box_scores USING (game_id)
