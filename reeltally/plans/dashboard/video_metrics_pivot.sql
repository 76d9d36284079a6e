SELECT extraction_day, channel_name, title, descr, v.created_on,
       avg(view_count) AS view_count, avg(like_count) AS like_count, avg(comment_count) AS comment_count,
       avg(extraction_day - v.created_on) AS video_age
FROM video_variables JOIN video_statics v USING (video_id) JOIN channel_details USING (channel_id)
WHERE channel_name IS NOT NULL
GROUP BY ALL
