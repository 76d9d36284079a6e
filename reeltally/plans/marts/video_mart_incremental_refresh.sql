WITH old_mart AS {{video_level_over_time}},
loaded_facts AS {{video_facts_append}},
new_mart AS (WITH video_variables AS (FROM loaded_facts) FROM {{video_level_over_time}})
SELECT n.channel_id, n.video_id, n.extraction_day, n.attribute, n.analysis_type,
       o.metric_value AS old_value, n.metric_value
FROM new_mart n LEFT JOIN old_mart o
  ON n.channel_id IS NOT DISTINCT FROM o.channel_id AND n.video_id = o.video_id
 AND n.extraction_day = o.extraction_day AND n.attribute = o.attribute AND n.analysis_type = o.analysis_type
WHERE n.metric_value IS DISTINCT FROM o.metric_value
