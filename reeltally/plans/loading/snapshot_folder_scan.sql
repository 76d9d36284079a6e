WITH lines AS (
    SELECT 'channel_details' AS table_name, snapshot_day,
           [channel_id, channel_name, created_on::TEXT, upload_playlist] AS cells
    FROM bundle_channels
    UNION ALL
    SELECT 'channel_evolution', snapshot_day,
           [channel_id, extraction_day::TEXT, views::TEXT, subscribers::TEXT, video_nr::TEXT]
    FROM bundle_channels
    UNION ALL
    SELECT 'video_statics', snapshot_day, [channel_id, video_id, created_on::TEXT, title, descr, duration::TEXT]
    FROM bundle_videos
    UNION ALL
    SELECT 'video_variables', snapshot_day,
           [video_id, extraction_day::TEXT, view_count::TEXT, like_count::TEXT, comment_count::TEXT]
    FROM bundle_videos
)
SELECT table_name, snapshot_day, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM lines
GROUP BY ALL
