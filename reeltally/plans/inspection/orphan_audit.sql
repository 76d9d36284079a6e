WITH offending(problem, entity_id) AS (
    SELECT 'channel_without_details', channel_id FROM channel_evolution ANTI JOIN channel_details USING (channel_id)
    UNION ALL
    SELECT 'channel_without_facts', channel_id FROM channel_details ANTI JOIN channel_evolution USING (channel_id)
    UNION ALL
    SELECT 'videos_of_unknown_channel', channel_id FROM video_statics ANTI JOIN channel_details USING (channel_id)
    UNION ALL
    SELECT 'video_without_statics', video_id FROM video_variables ANTI JOIN video_statics USING (video_id)
    UNION ALL
    SELECT 'video_without_facts', video_id FROM video_statics ANTI JOIN video_variables USING (video_id)
    UNION ALL
    SELECT 'video_in_several_channels', video_id FROM video_statics QUALIFY count(*) OVER (PARTITION BY video_id) > 1
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
