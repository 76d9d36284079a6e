WITH channels AS (
    SELECT *, row_number() OVER (ORDER BY channel_id) AS place FROM channel_details
), videos AS (
    SELECT *, row_number() OVER (ORDER BY channel_id, video_id) AS place FROM video_statics
), appearances(dictionary, prefix, original, place) AS (
    SELECT 'channel_id', 'CH_ID_', channel_id, place FROM channels
    UNION ALL SELECT 'channel_id', 'CH_ID_', channel_id, NULL FROM channel_evolution
    UNION ALL SELECT 'channel_id', 'CH_ID_', channel_id, NULL FROM video_statics
    UNION ALL SELECT 'channel_name', 'Channel_', channel_name, place FROM channels
    UNION ALL SELECT 'video_id', 'CH_ID_', video_id, place FROM videos
    UNION ALL SELECT 'video_id', 'CH_ID_', video_id, NULL FROM video_variables
    UNION ALL SELECT 'title', 'video_title_', title, place FROM videos
    UNION ALL SELECT 'descr', 'video_descr_', descr, place FROM videos
)
SELECT dictionary, original,
       prefix || (row_number() OVER (PARTITION BY dictionary ORDER BY min(place) NULLS LAST, original) - 1) AS pseudonym
FROM appearances
WHERE original IS NOT NULL
GROUP BY dictionary, prefix, original
