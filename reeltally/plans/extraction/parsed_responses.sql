-- Each response of the three logs once. item_count is null unless the body has an array of items.
WITH landed AS (
    SELECT 'channel_responses' AS source_table, * FROM channel_responses
    UNION BY NAME SELECT 'playlist_pages' AS source_table, * FROM playlist_pages
    UNION BY NAME SELECT 'video_responses' AS source_table, * FROM video_responses
)
SELECT * EXCLUDE (channel_id, video_id), video_id AS requested_video_id, try_cast(body AS JSON) AS doc,
       CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_array_length(doc, '$.items')::BIGINT END AS item_count
FROM landed
