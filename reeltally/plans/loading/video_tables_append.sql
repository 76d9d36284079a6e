SELECT channel_id, video_id, created_on, title, descr, duration, count(extraction_day) AS snapshots
FROM (FROM video_statics UNION ALL BY NAME FROM {{new_videos_anti_join}})
LEFT JOIN {{video_facts_append}} USING (video_id)
GROUP BY ALL
