SELECT channel_id, extraction_day, views, subscribers, video_nr,
       extraction_day - lag(extraction_day) OVER series AS days_delta,
       views - lag(views) OVER series AS views_delta,
       subscribers - lag(subscribers) OVER series AS subscribers_delta,
       video_nr - lag(video_nr) OVER series AS video_nr_delta,
       (extraction_day - created_on) / 365.25::DOUBLE AS age_years
FROM channel_evolution LEFT JOIN channel_details USING (channel_id)
WINDOW series AS (PARTITION BY channel_id ORDER BY extraction_day)
