SELECT selection_id, player_id, coalesce(gamelog_page, 0) AS page_no, total_rows,
       (total_rows + 9) // 10 AS total_pages, log.* EXCLUDE (player_id, total_rows)
FROM page_selections
JOIN (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS total_rows FROM {{player_game_log}}
) AS log USING (player_id)
WHERE page_name = 'Player Profile' AND game_no - 10 * page_no::HUGEINT BETWEEN 1 AND 10
