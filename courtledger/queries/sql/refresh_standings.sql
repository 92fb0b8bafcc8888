SELECT teamid, teamcity, teamname, teamslug, conference, conferencerecord, playoffrank,
       clinchindicator, division, divisionrecord, divisionrank,
       IF(winpct::TEXT LIKE '%nan', NULL, winpct) AS winpct,
       leaguerank, record, home, road, l10, ot, threeptsorless, tenptsormore,
       COLUMNS('streak$'), IF(COLUMNS('gamesback$')::TEXT LIKE '%nan', NULL, COLUMNS('gamesback$')),
       COLUMNS('^clinched'), eliminatedconference, season
FROM standings_feed
WHERE season = '2025-26'
  AND landed_at = (SELECT max(landed_at) FROM standings_feed WHERE season = '2025-26')
QUALIFY row_number() OVER (PARTITION BY teamid ORDER BY arrival_no) = 1
