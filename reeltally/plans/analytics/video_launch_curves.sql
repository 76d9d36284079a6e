WITH aged AS (
    SELECT *, extraction_day - created_on AS age FROM video_variables JOIN video_statics USING (video_id) WHERE age >= 0
), curves AS (
    SELECT channel_id, video_id,
           CASE WHEN max(age) >= 1 THEN arg_max(view_count, age) FILTER (age <= 1) END AS views_day_1,
           CASE WHEN max(age) >= 7 THEN arg_max(view_count, age) FILTER (age <= 7) END AS views_day_7,
           CASE WHEN max(age) >= 28 THEN arg_max(view_count, age) FILTER (age <= 28) END AS views_day_28
    FROM aged
    GROUP BY channel_id, video_id
    HAVING min(age) <= 1
)
SELECT *, views_day_7 / nullif(greatest(median(views_day_7) OVER (PARTITION BY channel_id), 0), 0) AS vs_channel
FROM curves
