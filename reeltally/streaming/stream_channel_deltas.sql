SELECT entity_id AS channel_id, extraction_day,
       extraction_day - lag(extraction_day) OVER series AS days_delta,
       counter_1 - lag(counter_1) OVER series AS views_delta,
       counter_2 - lag(counter_2) OVER series AS subscribers_delta,
       counter_3 - lag(counter_3) OVER series AS video_nr_delta
FROM {{incremental_snapshot_ingest}}
WHERE table_name = 'channel_evolution'
WINDOW series AS (PARTITION BY entity_id ORDER BY extraction_day)
