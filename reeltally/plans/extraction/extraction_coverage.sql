WITH answers AS (
    SELECT run_day, requested_video_id AS video_id, max(item_count) AS items, true AS requested
    FROM {{parsed_responses}}
    WHERE source_table = 'video_responses'
    GROUP BY ALL
)
SELECT run_day, playlist_id, count(video_id) AS listed,
       count(video_id) FILTER (items > 0) AS fetched,
       count(video_id) FILTER (items = 0) AS gone,
       count(video_id) FILTER (requested AND items IS NULL) AS failed,
       count(video_id) FILTER (requested IS NULL) AS not_requested
FROM (SELECT DISTINCT run_day, playlist_id FROM playlist_pages)
LEFT JOIN {{playlist_video_ids}} USING (run_day, playlist_id)
LEFT JOIN answers USING (run_day, video_id)
GROUP BY ALL
