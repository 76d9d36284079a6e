SELECT CASE WHEN duration <= 0 THEN 'unknown' WHEN duration <= 60 THEN 'short' WHEN duration <= 1200 THEN 'medium'
            WHEN duration <= 3600 THEN 'long' ELSE 'very_long' END AS band,
       year(created_on) AS created_year, count(*) AS videos, median(view_count) AS median_views,
       CASE WHEN sum(view_count) > 0 THEN sum(like_count) / sum(view_count) END AS like_rate,
       CASE WHEN sum(view_count) > 0 THEN sum(comment_count) / sum(view_count) END AS comment_rate
FROM {{videos_with_latest_counters}}
GROUP BY band, created_year
