SELECT DISTINCT ON (video_id) video_id, channel_id, created_on, title, descr, duration, snapshot_day
FROM {{valid_video_statics}} ANTI JOIN video_statics USING (video_id)
ORDER BY arrived_at, row_id
