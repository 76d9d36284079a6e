SELECT 'channel_id' AS kind, channel_id AS entity FROM channel_evolution
UNION
SELECT 'video_id', video_id FROM video_variables
UNION
SELECT 'channel_name', channel_name FROM channel_details SEMI JOIN channel_evolution USING (channel_id)
WHERE channel_name IS NOT NULL
