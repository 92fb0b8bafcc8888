SELECT team, strftime(game_date, '%Y-%m') AS month, count(*) AS attempts,
       quantile_disc(shot_distance, 0.25) AS p25, quantile_disc(shot_distance, 0.5) AS p50,
       quantile_disc(shot_distance, 0.75) AS p75, quantile_disc(shot_distance, 0.9) AS p90
FROM shot_charts
WHERE shot_distance IS NOT NULL
GROUP BY ALL
