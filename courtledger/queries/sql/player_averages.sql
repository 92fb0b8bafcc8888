SELECT stints.player_name, player_id, stints.team, headshot_url, position, jersey,
       profiles.team_name, logo_url AS team_logo_url, conference, division, games_played,
       min, pts, reb, ast, stl, blk, tov, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct
FROM {{stint_means}} AS stints
LEFT JOIN {{player_info}} AS profiles USING (player_id)
LEFT JOIN {{team_info}} AS teams ON teams.team = stints.team
