WITH lines AS (
    SELECT DISTINCT arrival_no, feed, file_name, line_text,
           [nullif(IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)]
               AS cells
    FROM landed_lines
    WHERE feed = 'shots' AND trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'GAME_ID,')
)
SELECT *,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){21}')
            THEN 'malformed'
            WHEN cells[2] IS DISTINCT FROM try_cast(cells[2] AS DATE)::VARCHAR
              OR list_bool_or(
                     [NOT regexp_full_match(cell, '[+-]?[0-9]+') OR try_cast(cell AS BIGINT) IS NULL
                      FOR cell IN list_select(cells, [3, 5, 7, 8, 9, 16, 17, 18, 19])
                      IF cell IS NOT NULL])
            THEN 'bad_value'
            WHEN cells[1] IS NULL OR cells[2] IS NULL THEN 'missing_key'
       END AS reason
FROM lines
