FROM box_scores
UNION ALL
SELECT * EXCLUDE (arrival_no) FROM {{accepted_lines}}
