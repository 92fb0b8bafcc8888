WITH printed AS (
    SELECT * EXCLUDE (game_id) REPLACE (
        printf(IF(min = floor(min), '%.0f', '%.1f'), min) AS min,
        printf('%.1f%%', fg_pct * IF(fg_pct <= 1, 100, 1)) AS fg_pct,
        printf('%.1f%%', fg3_pct * IF(fg3_pct <= 1, 100, 1)) AS fg3_pct,
        printf('%.1f%%', ft_pct * IF(ft_pct <= 1, 100, 1)) AS ft_pct
    )
    FROM {{player_game_log}}
)
SELECT player_id, game_no, coalesce(COLUMNS(* EXCLUDE (player_id, game_no))::VARCHAR, '—')
FROM printed
