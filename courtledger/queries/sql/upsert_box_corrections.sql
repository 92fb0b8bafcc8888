WITH changes AS (
    SELECT * EXCLUDE (arrival_no) FROM {{accepted_lines}}
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY arrival_no DESC) = 1
)
FROM box_scores ANTI JOIN changes USING (game_id, player_id)
UNION ALL
FROM changes
