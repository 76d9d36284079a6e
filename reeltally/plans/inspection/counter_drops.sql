WITH levels AS (
    SELECT video_id, extraction_day, unnest(['viewCount', 'likeCount', 'commentCount']) AS attribute,
           unnest([view_count, like_count, comment_count]) AS level
    FROM video_variables
), falls AS (
    SELECT video_id, extraction_day, attribute,
           lag(level) OVER (PARTITION BY video_id, attribute ORDER BY extraction_day) AS value_before, level
               AS value_after
    FROM levels
    QUALIFY value_after < value_before
)
SELECT f.*, min(l.extraction_day) FILTER (l.extraction_day > f.extraction_day AND level >= value_before) AS recovered_on
FROM falls f JOIN levels l USING (video_id, attribute)
GROUP BY ALL
