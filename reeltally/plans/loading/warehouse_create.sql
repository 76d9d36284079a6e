WITH definitions(table_name, key_columns, columns) AS (
    VALUES ('channel_details', 1, ['channel_id', 'channel_name', 'created_on', 'upload_playlist']),
           ('channel_evolution', 2, ['channel_id', 'extraction_day', 'views', 'subscribers', 'video_nr']),
           ('video_statics', 2, ['channel_id', 'video_id', 'created_on', 'title', 'descr', 'duration']),
           ('video_variables', 2, ['video_id', 'extraction_day', 'view_count', 'like_count', 'comment_count'])
), stored AS (
    SELECT 'channel_details' AS table_name, to_json(t) AS cells FROM channel_details t
    UNION ALL SELECT 'channel_evolution', to_json(t) FROM channel_evolution t
    UNION ALL SELECT 'video_statics', to_json(t) FROM video_statics t
    UNION ALL SELECT 'video_variables', to_json(t) FROM video_variables t
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('created_on', 'extraction_day') THEN 'date'
            WHEN column_name SIMILAR TO '.*_id|channel_name|upload_playlist|title|descr' THEN 'string'
            ELSE 'bigint' END AS data_type,
       list_position(columns, column_name) <= key_columns AS in_key,
       count(cells) AS row_count, count(cells) - count(cells ->> column_name) AS null_count
FROM (SELECT *, unnest(columns) AS column_name FROM definitions) LEFT JOIN stored USING (table_name)
GROUP BY ALL
