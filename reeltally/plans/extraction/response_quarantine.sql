WITH judged AS (
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                   WHEN json_type(doc, '$.error') <> 'NULL' THEN 'error'
                   WHEN coalesce(item_count, 0) = 0 THEN 'no_items' END AS reason
    FROM {{parsed_responses}}
)
SELECT source_table, response_id, run_day, reason,
       CASE WHEN json_type(doc, '$.error.code') LIKE '%BIGINT' THEN try_cast(doc ->> '$.error.code' AS BIGINT) END
           AS error_code,
       CASE WHEN source_table <> 'channel_responses' THEN bool_or(reason IS NULL) OVER request END AS recovered
FROM judged
WINDOW request AS (PARTITION BY source_table, run_day, playlist_id, page_token, requested_video_id)
QUALIFY reason IS NOT NULL
