SELECT selection_id, shots.*, shot_view
FROM page_selections JOIN {{player_shots}} AS shots USING (player_id)
WHERE page_name = 'Player Profile'
  AND (coalesce(len(selected_months), 0) = 0
       OR list_contains(selected_months, strftime(game_date, '%b %Y')))
  AND (coalesce(len(selected_zones), 0) = 0 OR list_contains(selected_zones, shot_zone_basic))
