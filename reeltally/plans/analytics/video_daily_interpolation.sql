WITH days AS (
    SELECT video_id, unnest(generate_series(min(extraction_day), max(extraction_day), INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM video_variables
    GROUP BY video_id
)
SELECT d.video_id, calendar_day, a.extraction_day = calendar_day AS observed,
       CASE WHEN observed THEN a.view_count
            ELSE b.view_count + (a.view_count - b.view_count) * (calendar_day - b.extraction_day)
                                / (a.extraction_day - b.extraction_day) END AS estimated_views,
       (a.view_count - b.view_count) / (a.extraction_day - b.extraction_day) AS daily_gain
FROM days d
ASOF JOIN video_variables a ON a.video_id = d.video_id AND calendar_day <= a.extraction_day
ASOF LEFT JOIN video_variables b ON b.video_id = d.video_id AND calendar_day > b.extraction_day
