WITH aliases AS {{pseudonym_dictionary}}
SELECT c.pseudonym AS channel_id, v.pseudonym AS video_id, extraction_day, attribute, analysis_type, metric_value
FROM (FROM {{channel_level_over_time}} UNION ALL BY NAME FROM {{video_level_over_time}}) m
LEFT JOIN (FROM aliases WHERE dictionary = 'channel_id') c ON c.original = m.channel_id
LEFT JOIN (FROM aliases WHERE dictionary = 'video_id') v ON v.original = m.video_id
