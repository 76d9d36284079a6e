SELECT DISTINCT ON (video_id, run_day)
       video_id, run_day AS extraction_day, view_count, like_count, comment_count, fetched_at
FROM {{video_payload_flatten}}
WHERE COLUMNS(['video_id', 'view_count', 'like_count', 'comment_count']) IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC
