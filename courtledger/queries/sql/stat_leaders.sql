SELECT leaders.* EXCLUDE (place), headshot_url
FROM {{top_players}} AS leaders LEFT JOIN {{player_info}} USING (player_id)
WHERE place = 1 AND stat <> 'fg3m'
