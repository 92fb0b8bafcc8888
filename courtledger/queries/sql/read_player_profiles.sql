SELECT player_id, display_first_last AS player_name, jersey, position, height, weight, country,
       team_abbreviation AS team, team_name,
       'https://img.example/headshots/' || player_id || '.png' AS headshot_url
FROM profile_feed
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY arrival_no) = 1
