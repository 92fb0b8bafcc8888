SELECT feed.* FROM box_feed AS feed
JOIN {{completed_games}} AS games
    ON games.game_id = feed.gameid AND games.game_date = feed.game_date
