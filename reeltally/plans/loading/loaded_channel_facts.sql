SELECT DISTINCT ON (channel_id, extraction_day) channel_id, extraction_day, views, subscribers, video_nr
FROM (FROM channel_evolution UNION ALL BY NAME FROM {{valid_channel_facts}})
ORDER BY snapshot_day NULLS FIRST, row_id
