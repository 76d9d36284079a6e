WITH growing AS (
    SELECT *, view_delta / days_delta AS views_per_day FROM {{video_deltas}} WHERE view_delta > 0
)
SELECT channel_id, extraction_day, row_number() OVER (rivals ORDER BY views_per_day DESC, video_id) AS video_rank,
       video_id, title, views_per_day, views_per_day / sum(views_per_day) OVER rivals AS share_of_channel
FROM growing JOIN video_statics USING (channel_id, video_id)
WINDOW rivals AS (PARTITION BY channel_id, extraction_day)
QUALIFY video_rank <= 10
