SELECT conference,
       row_number() OVER (PARTITION BY conference ORDER BY playoffrank, teamid) AS place,
       playoffrank, teamid, teamname, record,
       CASE WHEN readable THEN split_part(record, '-', 1)::BIGINT END AS wins,
       CASE WHEN readable THEN split_part(record, '-', 2)::BIGINT END AS losses,
       winpct, conferencegamesback, l10, currentstreak
FROM (
    SELECT *, regexp_full_match(split_part(record, '-', 1), ' *[0-9]{1,9} *')
          AND regexp_full_match(split_part(record, '-', 2), ' *[0-9]{1,9} *') AS readable
    FROM {{refresh_standings}}
)
WHERE conference IN ('East', 'West')
