SELECT selection_id, extraction_day, channel_name, metric_value
FROM {{channel_name_enrich}} JOIN dashboard_selections USING (analysis_type)
WHERE attribute = metric AND metric IN ('views', 'subscribers', 'videoNr')
  AND (list_contains(channel_names, 'All') OR list_contains(channel_names, channel_name))
