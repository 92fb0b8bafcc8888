WITH sources AS MATERIALIZED {{team_advanced_stats}}
SELECT records.team, records.team_name, conference, division, records.logo_url,
       records.wins || '-' || records.losses AS record, records.win_pct,
       avg_pts, avg_pts_allowed, avg_point_diff, fg_pct, fg3_pct, ft_pct,
       avg_pts_paint, avg_pts_fast_break, avg_bench_points, avg_pts_second_chance,
       avg_pts_off_turnovers, avg_lead_changes,
       off_rating, def_rating, net_rating, pace, pie, efg_pct
FROM {{team_records}} AS records
LEFT JOIN sources ON sources.team = records.team
LEFT JOIN {{ratings_by_name}} AS ratings ON ratings.team_name = records.team_name
WHERE records.team IN (SELECT team FROM league_teams)
