SELECT * EXCLUDE (shot_view) FROM {{selected_shots}}
WHERE shot_view IS NULL OR shot_view NOT IN ('Made', 'Missed')
   OR shot_made = IF(shot_view = 'Made', 1, 0)
