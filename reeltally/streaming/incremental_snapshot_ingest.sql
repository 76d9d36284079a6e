WITH facts AS (
    SELECT 'channel_evolution' AS table_name, channel_id AS entity_id, extraction_day,
           views AS counter_1, subscribers AS counter_2, video_nr AS counter_3, arrived_at, row_id
    FROM (FROM channel_evolution UNION ALL BY NAME FROM {{valid_channel_facts}})
    UNION ALL
    SELECT 'video_variables', video_id, extraction_day, view_count, like_count, comment_count, arrived_at, row_id
    FROM (FROM video_variables UNION ALL BY NAME FROM {{valid_video_facts}})
)
SELECT DISTINCT ON (table_name, entity_id, extraction_day) * EXCLUDE (arrived_at, row_id)
FROM facts
ORDER BY arrived_at NULLS FIRST, row_id
