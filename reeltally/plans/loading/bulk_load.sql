WITH offers AS (
    SELECT 'channel_details' AS table_name, snapshot_day, row_id, [channel_id] AS row_key,
           row_id IN (SELECT row_id FROM {{valid_channel_details}}) AS is_valid,
           channel_id IN (SELECT channel_id FROM channel_details) AS is_stored
    FROM bundle_channels
    UNION ALL
    SELECT 'channel_evolution', snapshot_day, row_id, [channel_id, extraction_day::VARCHAR],
           row_id IN (SELECT row_id FROM {{valid_channel_facts}}),
           EXISTS (FROM channel_evolution s WHERE s.channel_id = b.channel_id AND s.extraction_day = b.extraction_day)
    FROM bundle_channels b
    UNION ALL
    SELECT 'video_statics', snapshot_day, row_id, [channel_id, video_id],
           row_id IN (SELECT row_id FROM {{valid_video_statics}}),
           video_id IN (SELECT video_id FROM video_statics)
    FROM bundle_videos
    UNION ALL
    SELECT 'video_variables', snapshot_day, row_id, [video_id, extraction_day::VARCHAR],
           row_id IN (SELECT row_id FROM {{valid_video_facts}}),
           EXISTS (FROM video_variables s WHERE s.video_id = b.video_id AND s.extraction_day = b.extraction_day)
    FROM bundle_videos b
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, is_valid ORDER BY snapshot_day, row_id) AS turn
    FROM offers
)
SELECT table_name, snapshot_day, count(*) AS offered,
       count(*) FILTER (NOT is_valid) AS invalid,
       count(*) FILTER (is_valid AND is_stored) AS already_stored,
       count(*) FILTER (is_valid AND NOT is_stored AND turn > 1) AS repeated,
       count(*) FILTER (is_valid AND NOT is_stored AND turn = 1) AS appended
FROM ranked
GROUP BY ALL
