SELECT arrival_no, feed, file_name, reason, line_text
FROM (
    FROM {{checked_box_lines}}
    UNION ALL BY NAME
    FROM {{checked_shot_lines}}
    UNION ALL BY NAME
    SELECT DISTINCT *, 'unknown_feed' AS reason FROM landed_lines
    WHERE feed NOT IN ('box', 'shots') AND trim(line_text, ' ') <> ''
)
WHERE reason IS NOT NULL
