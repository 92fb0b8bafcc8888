FROM {{team_advanced_season}}
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY team_id) = 1
