SELECT view_name, 'created' AS status, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'player_averages', count(*), sum(games_played) FROM {{player_averages}} UNION ALL
    SELECT 'player_advanced_stats', count(*), sum(games_played)
    FROM {{player_advanced_stats}} UNION ALL
    SELECT 'player_consistency', count(*), sum(games_played) FROM {{player_consistency}} UNION ALL
    SELECT 'player_season_highs', count(*), sum(season_high_pts)
    FROM {{player_season_highs}} UNION ALL
    SELECT 'player_vs_opponent', count(*), sum(games_played) FROM {{player_vs_opponent}} UNION ALL
    SELECT 'player_rolling_averages', count(*), sum(pts) FROM {{player_rolling_averages}} UNION ALL
    SELECT 'team_game_results', count(*), sum(team_pts) FROM {{team_game_results}} UNION ALL
    SELECT 'team_records', count(*), sum(games_played) FROM {{team_records}} UNION ALL
    SELECT 'team_monthly_stats', count(*), sum(games_played) FROM {{team_monthly_stats}} UNION ALL
    SELECT 'team_vs_team', count(*), sum(games_played) FROM {{team_vs_team}} UNION ALL
    SELECT 'team_advanced_stats', count(*), sum(games_played) FROM {{team_advanced_stats}} UNION ALL
    SELECT 'team_shot_zones', count(*), sum(attempts) FROM {{team_shot_zones}} UNION ALL
    SELECT 'team_shot_distribution', count(*), sum(total_attempts)
    FROM {{team_shot_distribution}} UNION ALL
    SELECT 'game_shot_zones', count(*), sum(attempts) FROM {{game_shot_zones}}
) AS totals(view_name, row_count, total)
