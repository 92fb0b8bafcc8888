SELECT selection_id, page_selections.player_id, count(game_date) AS attempts,
       coalesce(sum(shot_made), 0)::BIGINT AS makes, count(*) FILTER (shot_made = 0) AS misses,
       IF(attempts = 0, 0, makes / attempts * 100) AS pct_made
FROM page_selections LEFT JOIN {{selected_shots}} USING (selection_id)
WHERE page_name = 'Player Profile'
GROUP BY 1, 2
