SELECT run_day AS extraction_day, channel_id, channel_name, created_on, upload_playlist, views, subscribers, video_nr
FROM {{channel_payload_flatten}}
WHERE channel_id IN (SELECT channel_id FROM {{watchlist_scan}})
  AND COLUMNS(['created_on', 'views', 'subscribers', 'video_nr']) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_day, channel_id ORDER BY fetched_at DESC, response_id DESC, item_nr) = 1
