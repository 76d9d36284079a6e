WITH bundle_rows AS (
    SELECT 'bundle_channels' AS source_table, row_id, to_json(b) AS cells, 'channel_id' AS id_column,
           channel_id AS id, extraction_day
    FROM bundle_channels b
    UNION ALL
    SELECT 'bundle_videos', row_id, to_json(b), 'video_id', video_id, extraction_day FROM bundle_videos b
), cells AS (
    SELECT source_table, row_id, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS cell
    FROM bundle_rows
), stored AS (
    SELECT 'channel_id' AS id_column, channel_id AS id, extraction_day FROM channel_evolution
    UNION ALL
    SELECT 'video_id', video_id, extraction_day FROM video_variables
)
SELECT source_table, row_id, 'missing' AS violation, column_name FROM cells
WHERE cell IS NULL AND column_name NOT IN ('channel_name', 'upload_playlist', 'descr')
UNION ALL
SELECT source_table, row_id, 'too_long', column_name FROM cells
WHERE column_name <> 'bundle_file'
    AND length(cell) > CASE column_name WHEN 'title' THEN 100 WHEN 'descr' THEN 5000 ELSE 50 END
UNION ALL
SELECT source_table, row_id, 'repeated_key', id_column FROM bundle_rows
WHERE id IS NOT NULL AND extraction_day IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY id_column, id, extraction_day) > 1
UNION ALL
SELECT source_table, row_id, 'stored_key', id_column FROM bundle_rows
    SEMI JOIN stored USING (id_column, id, extraction_day)
