WITH terms AS (
    SELECT stints.*, teams.team_name, logo_url, headshot_url, position, possessions, def_rating,
           fga + 0.44 * fta AS shots,
           total_fga + 0.44 * total_fta + total_tov AS used,
           36 * (pts + stl + blk - tov + 0.7 * (ast + reb + fgm - fga) + 0.4 * (ftm - fta))
               / nullif(min, 0) AS per_36
    FROM {{stint_means}} AS stints
    LEFT JOIN {{player_info}} USING (player_id)
    LEFT JOIN {{team_info}} AS teams ON teams.team = stints.team
    LEFT JOIN {{team_advanced_season}} USING (team_id)
), exact AS (
    SELECT *, pts / nullif(2 * shots, 0) AS ts_pct, (fgm + fg3m / 2) / nullif(fga, 0) AS efg_pct,
           ast / nullif(shots + ast + tov, 0) AS ast_ratio,
           tov / nullif(shots + ast + tov, 0) AS tov_ratio,
           fg3a / nullif(fga, 0) AS three_pt_rate, fta / nullif(fga, 0) AS ft_rate,
           pts / nullif(shots, 0) AS pts_per_shot,
           used * games_played * 240 / nullif(possessions * total_min, 0) AS usg_pct,
           100 * pts * games_played / nullif(used, 0) AS ortg, def_rating AS drtg,
           per_36 AS bpm_approx, (per_36 + 2) * total_min * games_played / 48 / 82 AS vorp_approx,
           (pts + reb + ast + stl + blk + fgm + ftm - tov - fga - fta) / 30 AS ws_approx
    FROM terms
)
SELECT player_name, player_id, team, team_name, headshot_url, position, logo_url AS team_logo_url,
       games_played, min, pts, reb, ast, stl, blk, tov, fgm, fga, fg3m, fg3a, ftm, fta,
       fg_pct, fg3_pct, ft_pct,
       round(COLUMNS('^(ts_pct|efg_pct|.*_ratio|.*_rate|pts_per_shot|usg_pct)$')
             ::DECIMAL(38, 12), 3)::DOUBLE,
       round(COLUMNS('rtg$')::DECIMAL(38, 10), 1)::DOUBLE,
       round(COLUMNS('_approx$')::DECIMAL(38, 11), 2)::DOUBLE
FROM exact
