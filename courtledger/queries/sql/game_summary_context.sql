WITH responses AS (
    SELECT * FROM summary_feed JOIN {{completed_games}} USING (game_id, game_date)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY arrival_no) = 1
)
SELECT game_id, game_date, entry.teamtricode AS team,
       entry.pointsinthepaint AS pts_paint, entry.pointssecondchance AS pts_second_chance,
       entry.pointsfromturnovers AS pts_off_turnovers, entry.pointsfastbreak AS pts_fast_break,
       entry.biggestlead AS largest_lead, game_header[1].lead_changes AS lead_changes,
       game_header[1].times_tied AS times_tied, game_header[1].attendance AS attendance,
       [line.team_timeouts_remaining FOR line IN line_score
        IF line.team_abbreviation = entry.teamtricode][-1] AS timeouts_remaining
FROM (SELECT *, unnest(other_stats) AS entry FROM responses WHERE len(game_header) > 0)
WHERE entry IS NOT NULL
