WITH responses AS (
    SELECT 'channel_responses' AS source_table, * FROM channel_responses
    UNION BY NAME SELECT 'playlist_pages' AS source_table, * FROM playlist_pages
    UNION BY NAME SELECT 'video_responses' AS source_table, * FROM video_responses
)
SELECT source_table, response_id AS record_id, r.run_day, r.fetched_at, r.playlist_id, r.page_token, r.channel_id,
       r.video_id, coalesce(r.body, '') AS body, item_count AS entries
FROM responses r JOIN {{parsed_responses}} USING (source_table, response_id)
UNION ALL BY NAME
SELECT 'watchlists' AS source_table, watchlist_id AS record_id, coalesce(body, '') AS body, id_count AS entries
FROM watchlists LEFT JOIN {{watchlist_id_list}} USING (watchlist_id)
