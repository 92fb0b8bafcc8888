SELECT team AS team_a, opponent AS team_b, games_played,
       wins AS team_a_wins, losses AS team_b_wins, avg_point_diff
FROM {{team_vs_team}}
WHERE team_name IS NOT NULL AND opponent_name IS NOT NULL
