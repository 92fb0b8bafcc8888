SELECT player_name, player_id, team,
       max(COLUMNS('^(pts|reb|ast|stl|blk|fgm|fg3m|ftm)$')) AS "season_high_\1",
       max(IF(min::TEXT LIKE '%nan', NULL, min)) AS season_high_min
FROM box_scores
GROUP BY player_name, player_id, team
