SELECT DISTINCT ON (video_id) video_id, extraction_day, view_count, like_count, comment_count,
       CASE WHEN video_id NOT IN (SELECT video_id FROM video_variables) THEN 'inserted'
            WHEN row_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM (FROM video_variables UNION ALL BY NAME FROM {{valid_video_facts}})
ORDER BY extraction_day DESC, arrived_at DESC NULLS LAST, row_id DESC
