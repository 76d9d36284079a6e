SELECT * FROM video_statics
JOIN (SELECT DISTINCT ON (video_id) * FROM video_variables ORDER BY extraction_day DESC) USING (video_id)
