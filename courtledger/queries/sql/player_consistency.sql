SELECT player_name, player_id, team, count(*) AS games_played,
       round(avg(COLUMNS('^(pts|reb|ast)$'))::DECIMAL(38, 10), 1)::DOUBLE AS "avg_\1",
       round(stddev_samp(COLUMNS('^(pts|reb|ast)$'))::DECIMAL(38, 11), 2)::DOUBLE AS "std_\1",
       round(var_samp(COLUMNS('^(pts|reb|ast)$'))::DECIMAL(38, 11), 2)::DOUBLE AS "var_\1",
       round((stddev_samp(COLUMNS('^(pts|reb|ast)$')) / nullif(avg(COLUMNS('^(pts|reb|ast)$')), 0))
             ::DECIMAL(38, 12), 3)::DOUBLE AS "cv_\1"
FROM box_scores
GROUP BY player_name, player_id, team
HAVING games_played >= 10
