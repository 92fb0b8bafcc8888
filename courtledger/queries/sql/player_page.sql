WITH profiles AS MATERIALIZED (
    FROM {{player_profile}}
    SEMI JOIN (FROM page_selections WHERE page_name = 'Player Profile') USING (player_id)
), pages AS (SELECT player_name, player_id FROM profiles)
SELECT player_name, player_id, section, row_no, game_date, game_id, team, opponent, position,
       games_played, min, pts, fg_pct, ts_pct, usg_pct, season_high_pts, std_pts,
       rolling_5_pts, rolling_10_pts, rolling_15_pts, avg_pts, avg_reb, avg_ast, avg_fg_pct
FROM (
    SELECT *, 'profile' AS section, 1 AS row_no FROM profiles
    UNION ALL BY NAME
    SELECT *, 'game_log' AS section, game_no AS row_no
    FROM pages JOIN {{player_game_log}} USING (player_id)
    UNION ALL BY NAME
    SELECT *, 'trend' AS section, point_no AS row_no
    FROM pages JOIN {{player_scoring_trend}} USING (player_name)
    UNION ALL BY NAME
    SELECT player_name, splits.*, 'opponents' AS section, place AS row_no
    FROM pages
    JOIN (SELECT * EXCLUDE (player_name) FROM {{player_opponent_splits}}) splits USING (player_id)
)
