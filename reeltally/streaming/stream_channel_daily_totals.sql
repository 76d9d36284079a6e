WITH counted AS (
    SELECT DISTINCT ON (video_id, extraction_day) *
    FROM {{valid_video_facts}}
    WHERE length(channel_id) <= 50
    ORDER BY arrived_at, row_id
)
SELECT channel_id, extraction_day, channel_name, count(*) AS videos, sum(view_count)::BIGINT AS view_count,
       sum(like_count)::BIGINT AS like_count, sum(comment_count)::BIGINT AS comment_count
FROM counted LEFT JOIN channel_details USING (channel_id)
GROUP BY ALL
