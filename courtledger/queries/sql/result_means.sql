-- One row per team, per team and month, and per team and opponent.
WITH exact AS (
    SELECT team, month, opponent, count(*) AS games_played,
           count(*) FILTER (result = 'W') AS wins, games_played - wins AS losses,
           wins / games_played AS win_pct,
           avg(COLUMNS('^team_(pts|reb|ast|stl|blk|tov)$')) AS "avg_\1",
           avg(opponent_pts) AS avg_pts_allowed,
           avg(team_pts) - avg_pts_allowed AS avg_point_diff,
           avg(team_fgm) / nullif(avg(team_fga), 0) AS fg_pct,
           avg(team_fg3m) / nullif(avg(team_fg3a), 0) AS fg3_pct,
           avg(team_ftm) / nullif(avg(team_fta), 0) AS ft_pct
    FROM (SELECT *, strftime(game_date, '%Y-%m') AS month FROM {{team_game_results}})
    GROUP BY GROUPING SETS ((team), (team, month), (team, opponent))
)
SELECT team, month, opponent, games_played, wins, losses,
       round(COLUMNS('^avg_')::DECIMAL(38, 10), 1)::DOUBLE,
       round(COLUMNS('_pct$')::DECIMAL(38, 12), 3)::DOUBLE
FROM exact
