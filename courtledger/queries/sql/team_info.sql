SELECT *, 'https://img.example/logos/' || team_id || '.svg' AS logo_url FROM league_teams
