-- Reads team_stats(team, stat, value) from the enclosing statement.
WITH pairs AS (
    SELECT a.team AS team_a, b.team AS team_b, stat, a.value AS value_a, b.value AS value_b,
           stat IN ('losses', 'avg_pts_allowed', 'avg_tov', 'def_rating', 'tov_pct') AS lower_wins,
           printf('%.1f%%', IF(b.value = 0, 0, abs((a.value - b.value) / abs(b.value)) * 100))
               AS gap
    FROM team_stats AS a JOIN team_stats AS b USING (stat)
    WHERE a.team <> b.team
)
SELECT team_a, team_b, stat, value_a, value_b,
       CASE WHEN value_a < value_b THEN IF(lower_wins, 'a', 'b')
            WHEN value_a > value_b THEN IF(lower_wins, 'b', 'a') END AS better,
       CASE better WHEN 'a' THEN '+' || gap WHEN 'b' THEN '-' || gap END AS delta_a,
       CASE better WHEN 'b' THEN '+' || gap WHEN 'a' THEN '-' || gap END AS delta_b
FROM pairs
