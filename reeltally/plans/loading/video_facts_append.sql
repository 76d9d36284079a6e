SELECT DISTINCT ON (video_id, extraction_day) video_id, extraction_day, view_count, like_count, comment_count
FROM (FROM video_variables UNION ALL BY NAME FROM {{valid_video_facts}})
ORDER BY snapshot_day NULLS FIRST, row_id
