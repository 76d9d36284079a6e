SELECT DISTINCT ON (channel_id, extraction_day) channel_id, extraction_day, views, subscribers, video_nr
FROM {{valid_channel_facts}}
ORDER BY snapshot_day, row_id
