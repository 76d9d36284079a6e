SELECT DISTINCT ON (channel_id, video_id) channel_id, video_id, created_on, title, descr, duration, snapshot_day
FROM {{valid_video_statics}} ANTI JOIN video_statics USING (video_id)
ORDER BY snapshot_day, row_id
