WITH gaps AS (
    SELECT *, nullif(created_on - lag(created_on) OVER (PARTITION BY channel_id ORDER BY created_on), 0) AS gap,
           count(*) OVER (PARTITION BY channel_id, isodow(created_on)) AS on_weekday
    FROM video_statics
)
SELECT channel_id, count(*) AS videos, count(DISTINCT created_on) AS upload_days,
       min(created_on) AS first_upload, max(created_on) AS last_upload,
       median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
       first(isodow(created_on) ORDER BY on_weekday DESC, isodow(created_on)) AS usual_weekday
FROM gaps
GROUP BY channel_id
