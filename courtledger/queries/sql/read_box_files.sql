SELECT arrival_no, file_name,
       (record ->> 'game_date')::DATE AS game_date,
       record ->> 'gameId' AS gameid,
       record ->> 'teamTricode' AS teamtricode,
       (record ->> 'personId')::BIGINT AS personid,
       record ->> 'firstName' AS firstname,
       record ->> 'familyName' AS familyname,
       record ->> 'minutes' AS minutes,
       (record ->> 'points')::BIGINT AS points,
       (record ->> 'reboundsTotal')::BIGINT AS reboundstotal,
       (record ->> 'assists')::BIGINT AS assists,
       (record ->> 'steals')::BIGINT AS steals,
       (record ->> 'blocks')::BIGINT AS blocks,
       (record ->> 'turnovers')::BIGINT AS turnovers,
       (record ->> 'fieldGoalsMade')::BIGINT AS fieldgoalsmade,
       (record ->> 'fieldGoalsAttempted')::BIGINT AS fieldgoalsattempted,
       (record ->> 'fieldGoalsPercentage')::DOUBLE AS fieldgoalspercentage,
       (record ->> 'threePointersMade')::BIGINT AS threepointersmade,
       (record ->> 'threePointersAttempted')::BIGINT AS threepointersattempted,
       (record ->> 'threePointersPercentage')::DOUBLE AS threepointerspercentage,
       (record ->> 'freeThrowsMade')::BIGINT AS freethrowsmade,
       (record ->> 'freeThrowsAttempted')::BIGINT AS freethrowsattempted,
       (record ->> 'freeThrowsPercentage')::DOUBLE AS freethrowspercentage
FROM {{checked_box_lines}}
WHERE reason IS NULL
