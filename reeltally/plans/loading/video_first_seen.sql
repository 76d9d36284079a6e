SELECT DISTINCT ON (channel_id, video_id) channel_id, video_id, created_on, title, descr, duration, snapshot_day
FROM bundle_videos SEMI JOIN {{valid_video_statics}} USING (row_id)
ORDER BY snapshot_day, row_id
