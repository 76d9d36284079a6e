WITH details AS (
    SELECT run_day, requested_video_id AS video_id, min(fetched_at) AS detailed_at
    FROM {{parsed_responses}}
    WHERE source_table = 'video_responses' AND item_count > 0
    GROUP BY ALL
)
SELECT run_day, playlist_id, video_id, first_listed_at AS listed_at, detailed_at
FROM {{playlist_video_ids}} LEFT JOIN details USING (run_day, video_id)
