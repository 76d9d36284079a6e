SELECT * FROM bundle_videos
WHERE length(video_id) <= 50 AND COLUMNS(['extraction_day', 'view_count', 'like_count', 'comment_count']) IS NOT NULL
