WITH highs AS (
    FROM {{player_season_highs}} SEMI JOIN league_teams USING (team)
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY season_high_pts DESC, player_id, team) = 1
), spreads AS (
    FROM {{player_consistency}} SEMI JOIN league_teams USING (team)
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY games_played DESC, player_id, team) = 1
), advanced AS (
    FROM {{player_advanced_stats}} SEMI JOIN league_teams USING (team)
    QUALIFY row_number() OVER (
        PARTITION BY player_name ORDER BY games_played DESC, player_id, team) = 1
)
SELECT advanced.*, COLUMNS('^(season_high|avg|std|var|cv)_')
FROM advanced JOIN highs USING (player_name) LEFT JOIN spreads USING (player_name)
