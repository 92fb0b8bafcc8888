WITH zones AS (
    SELECT selection_id, shot_zone_basic, count(shot_made) AS attempts,
           coalesce(sum(shot_made), 0)::BIGINT AS makes
    FROM {{selected_shots}}
    WHERE shot_zone_basic IS NOT NULL
    GROUP BY ALL
)
SELECT selection_id, shot_zone_basic,
       CASE shot_zone_basic
           WHEN 'Restricted Area' THEN 'RA' WHEN 'In The Paint (Non-RA)' THEN 'Paint'
           WHEN 'Mid-Range' THEN 'Mid' WHEN 'Left Corner 3' THEN 'LC3'
           WHEN 'Right Corner 3' THEN 'RC3' WHEN 'Above the Break 3' THEN 'ATB3'
           WHEN 'Backcourt' THEN 'Back' ELSE shot_zone_basic
       END AS zone_label,
       row_number() OVER (PARTITION BY selection_id ORDER BY attempts DESC, shot_zone_basic)
           AS place,
       attempts, makes,
       printf('%.0f', makes / nullif(attempts, 0) * 100 * 10)::DOUBLE / 10 AS fg_pct,
       trunc(attempts / nullif(max(attempts) OVER (PARTITION BY selection_id), 0) * 100)::BIGINT
           AS bar_width
FROM zones
