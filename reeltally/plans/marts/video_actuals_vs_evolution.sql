WITH cells AS (
    SELECT channel_id, extraction_day, video_id,
           unnest(['viewCount', 'likeCount', 'commentCount', 'VideoAge']) AS attribute,
           unnest([view_count, like_count, comment_count, extraction_day - created_on])::DOUBLE AS actuals,
           unnest([view_delta, like_delta, comment_delta, days_delta])::DOUBLE AS evolution
    FROM video_variables
    LEFT JOIN video_statics USING (video_id)
    LEFT JOIN {{video_deltas}} USING (channel_id, video_id, extraction_day)
)
SELECT * FROM cells WHERE actuals IS NOT NULL
