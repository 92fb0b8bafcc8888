SELECT means.team, own.team_name, own.logo_url,
       opponent, other.team_name AS opponent_name, other.logo_url AS opponent_logo_url,
       games_played, wins, losses, avg_pts, avg_pts_allowed, avg_point_diff
FROM {{result_means}} AS means
LEFT JOIN {{team_info}} AS own ON own.team = means.team
LEFT JOIN {{team_info}} AS other ON other.team = means.opponent
WHERE opponent IS NOT NULL
