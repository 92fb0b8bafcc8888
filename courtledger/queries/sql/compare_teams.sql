WITH records AS (
    SELECT team, COLUMNS('^(wins|losses|avg_.*|.*_pct)$')::DOUBLE
    FROM {{team_records}} SEMI JOIN league_teams USING (team)
), team_stats AS (
    FROM records UNPIVOT INCLUDE NULLS (value FOR stat IN (COLUMNS(* EXCLUDE (team))))
)
FROM {{compared_stats}}
