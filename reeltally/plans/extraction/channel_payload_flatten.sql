SELECT response_id, item_nr, run_day, fetched_at,
       item ->> '$.id' AS channel_id,
       item ->> '$.snippet.title' AS channel_name,
       created_on,
       item ->> '$.contentDetails.relatedPlaylists.uploads' AS upload_playlist,
       try_cast(regexp_extract(item ->> '$.statistics.viewCount', '^\d{1,18}$') AS BIGINT) AS views,
       try_cast(regexp_extract(item ->> '$.statistics.subscriberCount', '^\d{1,18}$') AS BIGINT) AS subscribers,
       try_cast(regexp_extract(item ->> '$.statistics.videoCount', '^\d{1,18}$') AS BIGINT) AS video_nr
FROM {{response_items}}
WHERE source_table = 'channel_responses'
