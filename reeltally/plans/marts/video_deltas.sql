SELECT channel_id, video_id, extraction_day,
       extraction_day - lag(extraction_day) OVER series AS days_delta,
       view_count - lag(view_count) OVER series AS view_delta,
       like_count - lag(like_count) OVER series AS like_delta,
       comment_count - lag(comment_count) OVER series AS comment_delta
FROM video_variables JOIN video_statics USING (video_id)
WINDOW series AS (PARTITION BY channel_id, video_id ORDER BY extraction_day)
QUALIFY days_delta IS NOT NULL
