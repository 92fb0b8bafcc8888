SELECT gameid AS game_id, game_date, 'malformed_minutes' AS reason, min(minutes) AS example
FROM {{read_box_scores}}
WHERE arrival_no IN (SELECT arrival_no FROM {{parse_minutes}} WHERE status = 'malformed')
GROUP BY gameid, game_date
