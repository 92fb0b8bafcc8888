SELECT game_id, game_date, team,
       sum(COLUMNS('^(pts|reb|ast|stl|blk|tov|fgm|fga|fg3m|fg3a|ftm|fta)$'))::BIGINT AS "team_\1"
FROM box_scores
GROUP BY game_id, game_date, team
