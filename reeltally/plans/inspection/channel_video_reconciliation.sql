SELECT channel_id, extraction_day, views AS reported_views, video_nr AS reported_videos,
       coalesce(sum(view_count), 0)::BIGINT AS summed_views, count(video_id) AS counted_videos,
       views - summed_views AS views_gap, video_nr - counted_videos AS videos_gap
FROM video_variables JOIN video_statics USING (video_id) FULL JOIN channel_evolution USING (channel_id, extraction_day)
GROUP BY channel_id, extraction_day, views, video_nr
