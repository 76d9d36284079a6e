WITH watched AS (SELECT DISTINCT channel_id FROM {{watchlist_scan}}),
belongings AS (
    SELECT *, channel_id NOT IN (FROM watched) AND EXISTS (FROM watched) AS moves
    FROM (
        SELECT 'channel_details' AS table_name, channel_id AS entity_id, channel_id FROM channel_details
        UNION ALL SELECT 'channel_evolution', channel_id, channel_id FROM channel_evolution
        UNION ALL SELECT 'video_statics', video_id, channel_id FROM video_statics
    )
), videos AS (
    SELECT entity_id AS video_id, bool_and(moves) AS moves
    FROM belongings WHERE table_name = 'video_statics' GROUP BY ALL
)
SELECT table_name, entity_id, count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (moves) AS archived_rows
FROM (
    SELECT table_name, entity_id, moves FROM belongings
    UNION ALL
    SELECT 'video_variables', video_id, coalesce(moves, false) FROM video_variables LEFT JOIN videos USING (video_id)
)
GROUP BY ALL
