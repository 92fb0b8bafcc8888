SELECT gameid AS game_id, game_date, teamtricode AS team, personid AS player_id,
       firstname || ' ' || familyname AS player_name, clocks.min,
       points AS pts, reboundstotal AS reb, assists AS ast,
       steals AS stl, blocks AS blk, turnovers AS tov,
       fieldgoalsmade AS fgm, fieldgoalsattempted AS fga,
       IF(fieldgoalspercentage::TEXT LIKE '%nan', NULL, fieldgoalspercentage) AS fg_pct,
       threepointersmade AS fg3m, threepointersattempted AS fg3a,
       IF(threepointerspercentage::TEXT LIKE '%nan', NULL, threepointerspercentage) AS fg3_pct,
       freethrowsmade AS ftm, freethrowsattempted AS fta,
       IF(freethrowspercentage::TEXT LIKE '%nan', NULL, freethrowspercentage) AS ft_pct,
       arrival_no
FROM {{read_box_scores}} JOIN {{parse_minutes}} AS clocks USING (arrival_no)
WHERE clocks.min > 0 AND gameid NOT IN (SELECT game_id FROM {{rejected_games}})
