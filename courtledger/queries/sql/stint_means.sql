SELECT player_name, player_id, team, count(DISTINCT game_id) AS games_played,
       round(avg(COLUMNS('^(min|pts|reb|ast|stl|blk|tov|f[gt]3?[ma])$'))
             ::DECIMAL(38, 10), 1)::DOUBLE,
       round(avg(COLUMNS('_pct$'))::DECIMAL(38, 12), 3)::DOUBLE,
       sum(COLUMNS('^(min|fga|fta|tov)$'))::DOUBLE AS "total_\1"
FROM {{lines_without_nan}}
GROUP BY player_name, player_id, team
