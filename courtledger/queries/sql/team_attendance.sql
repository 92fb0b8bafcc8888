SELECT team, team_name, logo_url, count(DISTINCT game_id) AS games_played,
       round(avg(COLUMNS('^(pts_.*|largest_lead|lead_changes|times_tied)$'))::DECIMAL(38, 10), 1)
           ::DOUBLE AS "avg_\1",
       round(avg(attendance)) AS avg_attendance
FROM {{game_summary_context}} LEFT JOIN {{team_info}} USING (team)
GROUP BY team, team_name, logo_url
