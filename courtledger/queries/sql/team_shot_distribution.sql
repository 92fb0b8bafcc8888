WITH counts AS (
    SELECT team,
           count(*) FILTER (shot_zone_basic = 'Restricted Area') AS pct_restricted_area,
           count(*) FILTER (shot_zone_basic = 'In The Paint (Non-RA)') AS pct_paint_non_ra,
           count(*) FILTER (shot_zone_basic = 'Mid-Range') AS pct_midrange,
           count(*) FILTER (shot_zone_basic = 'Left Corner 3') AS pct_corner_3_left,
           count(*) FILTER (shot_zone_basic = 'Right Corner 3') AS pct_corner_3_right,
           count(*) FILTER (shot_zone_basic = 'Above the Break 3') AS pct_above_break_3,
           count(*) AS total_attempts, sum(shot_made)::BIGINT AS total_makes
    FROM shot_charts
    GROUP BY team
)
SELECT team, round((100 * COLUMNS('^pct_') / total_attempts)::DECIMAL(38, 10), 1)::DOUBLE,
       total_attempts, total_makes,
       round((total_makes / total_attempts)::DECIMAL(38, 12), 3)::DOUBLE AS overall_fg_pct
FROM counts
