WITH offered AS (
    SELECT DISTINCT ON (video_id, extraction_day) video_id, extraction_day, view_count, like_count, comment_count
    FROM {{valid_video_facts}}
    ORDER BY arrived_at DESC, row_id DESC
)
SELECT * FROM video_variables ANTI JOIN offered USING (extraction_day)
UNION ALL
SELECT * FROM offered SEMI JOIN video_variables USING (extraction_day)
