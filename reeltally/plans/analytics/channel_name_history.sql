WITH bundle_videos AS (SELECT row_id, snapshot_day, channel_id AS video_id, channel_name AS title FROM bundle_channels)
SELECT * RENAME (video_id AS channel_id, title AS channel_name) FROM {{video_title_history}}
