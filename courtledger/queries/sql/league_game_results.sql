FROM {{team_game_results}}
WHERE team IN (SELECT team FROM league_teams) AND opponent IN (SELECT team FROM league_teams)
