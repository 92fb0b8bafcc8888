SELECT * REPLACE (
    IF(min::TEXT LIKE '%nan', NULL, min) AS min,
    IF(fg_pct::TEXT LIKE '%nan', NULL, fg_pct) AS fg_pct,
    IF(fg3_pct::TEXT LIKE '%nan', NULL, fg3_pct) AS fg3_pct,
    IF(ft_pct::TEXT LIKE '%nan', NULL, ft_pct) AS ft_pct
)
FROM box_scores
