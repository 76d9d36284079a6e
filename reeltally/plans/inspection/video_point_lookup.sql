SELECT * FROM video_variables
WHERE video_id = (SELECT first(video_id ORDER BY extraction_day DESC, view_count DESC, video_id) FROM video_variables)
