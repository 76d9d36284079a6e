SELECT row_number() OVER (ORDER BY extraction_day, created_on NULLS FIRST, video_id, channel_id) AS row_position,
       extraction_day, created_on, channel_id, video_id, view_count, like_count, comment_count,
       extraction_day - created_on AS video_age
FROM video_variables LEFT JOIN video_statics USING (video_id)
