SELECT extraction_day, channel_name, m.created_on, extraction_day - m.created_on AS age_days,
       attribute, analysis_type, metric_value
FROM {{channel_level_over_time}} m LEFT JOIN channel_details USING (channel_id)
