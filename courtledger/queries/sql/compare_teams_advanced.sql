WITH ratings AS (
    SELECT team, off_rating, def_rating, net_rating, pace, efg_pct, ts_pct, tov_pct, pie
    FROM league_teams JOIN {{ratings_by_name}} USING (team_name)
    WHERE team IN (SELECT team FROM {{team_game_results}})
), team_stats AS (
    FROM ratings UNPIVOT INCLUDE NULLS (value FOR stat IN (COLUMNS(* EXCLUDE (team))))
)
FROM {{compared_stats}}
