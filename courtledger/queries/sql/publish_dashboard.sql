WITH league AS (SELECT team FROM league_teams),
games_by_name AS (
    SELECT max(games_played) AS games FROM {{stint_means}} SEMI JOIN league USING (team)
    GROUP BY player_name
), lines_by_name AS (
    SELECT max(games_played) AS lines FROM {{player_consistency}} SEMI JOIN league USING (team)
    GROUP BY player_name
), highs_by_name AS (
    SELECT max(season_high_pts) AS high FROM {{player_season_highs}} SEMI JOIN league USING (team)
    GROUP BY player_name
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'player_averages', count(*), sum(games) FROM games_by_name UNION ALL
    SELECT 'player_advanced_stats', count(*), sum(games) FROM games_by_name UNION ALL
    SELECT 'player_consistency', count(*), sum(lines) FROM lines_by_name UNION ALL
    SELECT 'player_season_highs', count(*), sum(high) FROM highs_by_name UNION ALL
    SELECT 'player_rolling_averages', count(*), sum(pts) FROM {{player_rolling_averages}}
    WHERE team IN (FROM league) UNION ALL
    SELECT 'player_vs_opponent', count(*), sum(games_played) FROM {{player_vs_opponent}}
    WHERE opponent IN (FROM league) UNION ALL
    SELECT 'team_game_results', count(*), sum(team_pts) FROM {{league_game_results}} UNION ALL
    SELECT 'team_records', count(*), sum(games_played) FROM {{team_records}}
    WHERE team IN (FROM league) UNION ALL
    SELECT 'team_monthly_stats', count(*), sum(games_played) FROM {{team_monthly_stats}}
    WHERE team IN (FROM league) UNION ALL
    SELECT 'team_vs_team', count(*), sum(games_played) FROM {{head_to_head}} UNION ALL
    SELECT 'team_advanced_stats', count(*), sum(games_played) FROM {{team_advanced_stats}}
    WHERE team IN (FROM league) UNION ALL
    SELECT 'team_shot_zones', count(*), sum(attempts) FROM {{team_shot_zones}}
    WHERE team IN (FROM league) UNION ALL
    SELECT 'team_advanced_season', count(*), sum(games_played)
    FROM {{team_advanced_season}} UNION ALL
    SELECT 'league_standings', count(*), sum(playoffrank) FROM {{refresh_standings}}
) AS totals(table_name, row_count, total)
