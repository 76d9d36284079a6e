SELECT run_day AS extraction_day, * EXCLUDE (response_id, run_day, fetched_at)
FROM (FROM {{video_payload_flatten}} WHERE COLUMNS(*) IS NOT NULL)
SEMI JOIN {{watched_uploads}} USING (run_day, video_id)
QUALIFY row_number() OVER (PARTITION BY run_day, video_id ORDER BY fetched_at DESC, response_id DESC) = 1
