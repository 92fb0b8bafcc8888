SELECT table_name, game_id,
       row_count - IF(table_name = 'box_scores', 0, rows_added) AS rows_at_stop,
       row_count, control_total
FROM {{backfill_season}}
