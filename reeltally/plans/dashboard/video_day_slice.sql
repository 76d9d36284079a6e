WITH bubbles AS {{video_metrics_pivot}}
SELECT selection_id, bubbles.*, count(DISTINCT title) OVER (PARTITION BY selection_id) AS title_count
FROM dashboard_selections JOIN bubbles
    ON extraction_day = coalesce(selected_day, (SELECT max(extraction_day) FROM bubbles))
WHERE list_contains(channel_names, 'All') OR list_contains(channel_names, channel_name)
