SELECT video_id, extraction_day, view_count, like_count, comment_count
FROM {{video_facts_append}}
