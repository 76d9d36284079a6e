WITH listed AS (
    SELECT DISTINCT run_day, video_id
    FROM {{playlist_video_ids}} JOIN {{daily_channel_extract}}
        ON run_day = extraction_day AND playlist_id = upload_playlist
), usable AS (
    FROM {{video_payload_flatten}} WHERE COLUMNS(*) IS NOT NULL
)
SELECT run_day, video_id, max(fetched_at) AS fetched_at
FROM listed LEFT JOIN usable USING (run_day, video_id)
GROUP BY ALL
