SELECT t.video_id, t.extraction_day, t.view_count - y.view_count AS view_gain
FROM video_variables t JOIN video_variables y ON y.video_id = t.video_id AND y.extraction_day = t.extraction_day - 1
