SELECT * FROM scoreboard_feed
WHERE gameid IS NOT NULL AND game_date BETWEEN DATE '2025-10-22' AND DATE '2026-04-13'
