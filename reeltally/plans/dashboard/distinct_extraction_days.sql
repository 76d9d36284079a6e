SELECT extraction_day, row_number() OVER (ORDER BY extraction_day DESC) AS day_rank, day_rank = 1 AS is_latest,
       count(*) AS videos
FROM video_variables
GROUP BY extraction_day
