WITH loaded_lines AS {{load_box_scores}}, loaded_shots AS {{load_shots}}
SELECT object_name, kind, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    WITH box_scores AS (FROM loaded_lines), shot_charts AS (FROM loaded_shots)
    SELECT 'box_scores', 'table', count(*), sum(pts) FROM box_scores UNION ALL
    SELECT 'game_summary', 'table', count(*), sum(pts_paint) FROM {{load_game_summaries}} UNION ALL
    SELECT 'shot_charts', 'table', count(*), sum(shot_made) FROM shot_charts UNION ALL
    SELECT 'player_info', 'table', count(*), 0 FROM {{player_info}} UNION ALL
    SELECT 'team_info', 'table', count(*), 0 FROM {{team_info}} UNION ALL
    SELECT 'team_advanced_season', 'table', count(*), sum(games_played)
    FROM {{team_advanced_season}} UNION ALL
    SELECT view_name, 'view', row_count, control_total FROM {{register_views}}
) AS totals(object_name, kind, row_count, total)
