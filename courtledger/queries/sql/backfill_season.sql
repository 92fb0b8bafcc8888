SELECT table_name, game_id, count(*) AS row_count, count(*) FILTER (added) AS rows_added,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM {{loaded_fact_rows}}
GROUP BY ALL
