SELECT day::DATE AS game_date,
       count(DISTINCT gameid) AS games_listed,
       count(DISTINCT gameid) FILTER (gamestatus = 3) AS games_finished,
       IF(games_finished > 0, 'load', 'skip') AS outcome
FROM generate_series(DATE '2025-10-22', DATE '2026-04-13', INTERVAL 1 DAY) AS days(day)
LEFT JOIN scoreboard_feed AS polls ON polls.game_date = day::DATE
GROUP BY day
