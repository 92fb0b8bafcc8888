WITH quarantine AS MATERIALIZED {{quarantine_bad_records}},
box_feed AS MATERIALIZED (
    SELECT * EXCLUDE (file_name), NULL AS landed_at
    FROM {{read_box_files}} ANTI JOIN (FROM quarantine WHERE feed = 'box') USING (file_name)
),
shot_feed AS MATERIALIZED (SELECT * EXCLUDE (file_name), NULL AS landed_at FROM {{read_shot_files}})
SELECT * RENAME (game_id AS item) FROM {{backfill_season}} WHERE table_name <> 'game_summary'
UNION ALL
SELECT 'quarantine', file_name, count(*), count(*), 0 FROM quarantine GROUP BY file_name
