SELECT response_id, run_day, fetched_at,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.id' AS video_id,
       created_on,
       item ->> '$.snippet.title' AS title,
       coalesce(item ->> '$.snippet.description', '') AS descr,
       coalesce(full_seconds, 0) AS duration,
       try_cast(regexp_extract(item ->> '$.statistics.viewCount', '^\d{1,18}$') AS BIGINT) AS view_count,
       try_cast(regexp_extract(coalesce(item ->> '$.statistics.likeCount', '0'), '^\d{1,18}$') AS BIGINT)
           AS like_count,
       try_cast(regexp_extract(coalesce(item ->> '$.statistics.commentCount', '0'), '^\d{1,18}$') AS BIGINT)
           AS comment_count
FROM {{response_items}}
LEFT JOIN {{duration_seconds}} ON duration_text = (item ->> '$.contentDetails.duration')
WHERE source_table = 'video_responses' AND item_nr = 1
