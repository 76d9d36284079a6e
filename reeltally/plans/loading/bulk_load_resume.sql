SELECT 'channel_evolution' AS table_name, extraction_day, count(*) AS row_count,
       count(DISTINCT channel_id) AS entities, sum(views)::BIGINT AS total_views
FROM {{loaded_channel_facts}}
GROUP BY extraction_day
UNION ALL
SELECT 'video_variables', extraction_day, count(*), count(DISTINCT video_id), sum(view_count)::BIGINT
FROM {{video_facts_append}}
GROUP BY extraction_day
