SELECT 'main' AS layout, * FROM {{clean_game_summary}}
UNION ALL BY NAME
SELECT 'context' AS layout, * FROM {{game_summary_context}}
