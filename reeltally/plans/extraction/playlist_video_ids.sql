SELECT run_day, playlist_id, item ->> '$.snippet.resourceId.videoId' AS video_id,
       count(*) AS listings, min(fetched_at) AS first_listed_at
FROM {{response_items}}
WHERE source_table = 'playlist_pages' AND video_id IS NOT NULL
GROUP BY ALL
