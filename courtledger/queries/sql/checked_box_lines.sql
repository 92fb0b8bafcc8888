WITH lines AS (
    SELECT DISTINCT arrival_no, feed, file_name, line_text,
           IF(json_valid(line_text), line_text, 'null')::JSON AS record
    FROM landed_lines WHERE feed = 'box' AND trim(line_text, ' ') <> ''
)
SELECT *,
       CASE WHEN json_type(record) <> 'OBJECT' THEN 'malformed'
            WHEN list_bool_or(
                     [json_type(record, name) NOT IN ('NULL', 'VARCHAR')
                      FOR name IN ['gameId', 'teamTricode', 'firstName', 'familyName', 'minutes']])
              OR list_bool_or(
                     [json_type(record, name) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                      OR (record ->> name) IS NOT NULL
                         AND try_cast(record ->> name AS BIGINT) IS NULL
                      FOR name IN ['personId', 'points', 'reboundsTotal', 'assists', 'steals',
                                   'blocks', 'turnovers', 'fieldGoalsMade', 'fieldGoalsAttempted',
                                   'threePointersMade', 'threePointersAttempted',
                                   'freeThrowsMade', 'freeThrowsAttempted']])
              OR list_bool_or(
                     [json_type(record, shot || 'Percentage')
                          NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      FOR shot IN ['fieldGoals', 'threePointers', 'freeThrows']])
              OR (record ->> 'game_date')
                     IS DISTINCT FROM try_cast(record ->> 'game_date' AS DATE)::VARCHAR
            THEN 'bad_value'
            WHEN (record ->> 'gameId') IS NULL OR (record ->> 'game_date') IS NULL
            THEN 'missing_key'
       END AS reason
FROM lines
