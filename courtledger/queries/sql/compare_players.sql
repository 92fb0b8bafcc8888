WITH chosen AS (
    SELECT selection_id, unnest(list_distinct(selected_players)) AS player_name
    FROM page_selections
    WHERE page_name = 'Player Comparison' AND list_unique(selected_players) BETWEEN 2 AND 4
)
SELECT selection_id, player_name, team, games_played, min, pts, reb, ast, stl, blk, tov,
       fg_pct, fg3_pct, ft_pct, ts_pct, efg_pct, usg_pct, bpm_approx, vorp_approx, ws_approx,
       ortg, drtg, avg_pts, std_pts, cv_pts, avg_reb, std_reb, cv_reb, avg_ast, std_ast, cv_ast
FROM chosen JOIN {{player_cards}} USING (player_name)
