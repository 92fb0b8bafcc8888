WITH regular AS (FROM rating_feed WHERE season = '2025-26' AND season_type = 'Regular Season')
SELECT team_id, team_name, gp AS games_played, w AS wins, l AS losses,
       IF(w_pct::TEXT LIKE '%nan', NULL, w_pct) AS win_pct,
       IF(COLUMNS('_rating$|^ast_|reb_pct$')::TEXT LIKE '%nan', NULL,
          COLUMNS('_rating$|^ast_|reb_pct$')),
       IF(tm_tov_pct::TEXT LIKE '%nan', NULL, tm_tov_pct) AS tov_pct,
       IF(COLUMNS('^(efg_|ts_|pace)')::TEXT LIKE '%nan', NULL, COLUMNS('^(efg_|ts_|pace)')),
       poss AS possessions, IF(pie::TEXT LIKE '%nan', NULL, pie) AS pie, season
FROM regular
WHERE landed_at = (SELECT max(landed_at) FROM regular)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY arrival_no) = 1
