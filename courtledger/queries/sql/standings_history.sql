WITH days AS (
    SELECT unnest(generate_series(DATE '2025-10-22', DATE '2026-04-13', INTERVAL 1 DAY))::DATE
           AS standings_date
), spelled AS (
    SELECT standings_date, teams.team, conference,
           coalesce(string_agg(result, '' ORDER BY game_date, game_id, result), '') AS results
    FROM days CROSS JOIN league_teams AS teams
    LEFT JOIN {{team_game_results}} AS games
        ON games.team = teams.team AND game_date BETWEEN DATE '2025-10-22' AND standings_date
    GROUP BY ALL
), counted AS (
    SELECT *, length(replace(results, 'L', '')) AS wins, length(results) - wins AS losses,
           wins / nullif(length(results), 0) AS win_pct
    FROM spelled
)
SELECT standings_date, team, conference, wins, losses, win_pct,
       rank() OVER (rivals ORDER BY win_pct DESC NULLS LAST) AS conference_rank,
       (max(wins - losses) OVER rivals - (wins - losses)) / 2 AS games_back,
       length(replace(right(results, 10), 'L', '')) AS last10_wins,
       length(rtrim(results, 'L')) - length(rtrim(results, 'W')) AS current_streak
FROM counted
WINDOW rivals AS (PARTITION BY standings_date, conference)
