SELECT * FROM bundle_channels
WHERE length(channel_id) <= 50 AND created_on IS NOT NULL
  AND coalesce(length(channel_name), 0) <= 50 AND coalesce(length(upload_playlist), 0) <= 50
