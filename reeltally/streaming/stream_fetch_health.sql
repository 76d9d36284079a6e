SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (item_count > 0) AS with_items, count(*) FILTER (item_count = 0) AS without_items,
       count(*) FILTER (item_count IS NULL) AS failed, failed / responses AS failure_rate
FROM {{parsed_responses}}
WHERE source_table = 'video_responses'
GROUP BY window_start
