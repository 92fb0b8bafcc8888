SELECT game_id, game_date, entry.teamtricode AS team,
       entry.pointsinthepaint AS pts_paint, entry.pointssecondchance AS pts_second_chance,
       entry.pointsfromturnovers AS pts_off_turnovers, entry.pointsfastbreak AS pts_fast_break,
       entry.biggestlead AS largest_lead, entry.biggestscoringrun AS biggest_scoring_run,
       entry.leadchanges AS lead_changes, entry.timestied AS times_tied,
       entry.benchpoints AS bench_points, entry.turnoversteam AS turnovers_team,
       entry.turnoverstotal AS turnovers_total, entry.reboundsteam AS rebounds_team
FROM (
    SELECT game_id, game_date, arrival_no,
           unnest(other_stats) AS entry, generate_subscripts(other_stats, 1) AS entry_no
    FROM summary_feed JOIN {{completed_games}} USING (game_id, game_date)
)
WHERE entry IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY arrival_no, entry_no) = 1
