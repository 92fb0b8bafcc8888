WITH loaded_lines AS (FROM {{load_box_scores}}),
facts AS (
    SELECT table_name, game_id, control FROM {{loaded_fact_rows}} WHERE table_name <> 'box_scores'
    UNION ALL
    SELECT 'box_scores', game_id, pts
    FROM (WITH box_scores AS (FROM loaded_lines) FROM {{upsert_box_corrections}})
)
SELECT table_name, game_id, count(*) AS rows_before, count(*) AS row_count,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM facts
GROUP BY ALL
