WITH totals AS {{team_game_totals}}
SELECT own.*, other.team AS opponent, other.team_pts AS opponent_pts,
       IF(own.team_pts > other.team_pts, 'W', 'L') AS result
FROM totals AS own JOIN totals AS other USING (game_id)
WHERE own.team <> other.team
