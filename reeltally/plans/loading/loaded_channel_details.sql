SELECT DISTINCT ON (channel_id) channel_id, channel_name, created_on, upload_playlist
FROM (FROM channel_details UNION ALL BY NAME FROM {{valid_channel_details}})
ORDER BY snapshot_day NULLS FIRST, row_id
