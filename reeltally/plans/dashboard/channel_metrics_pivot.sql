SELECT extraction_day::VARCHAR AS status_at, channel_name,
       avg(views) AS views, avg(subscribers) AS subscribers, avg(video_nr) AS video_nr,
       max(avg(views)) OVER () + 5000000 AS views_axis_max,
       max(avg(subscribers)) OVER () + 50000 AS subscribers_axis_max
FROM channel_evolution JOIN channel_details USING (channel_id)
WHERE channel_name IS NOT NULL
GROUP BY extraction_day, channel_name
