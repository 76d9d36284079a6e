SELECT channel_id, video_id, v.created_on, title, round(duration / 60, 4) AS minutes, descr, channel_name
FROM video_statics v LEFT JOIN channel_details USING (channel_id)
