SELECT * FROM bundle_channels
WHERE length(channel_id) <= 50 AND COLUMNS(['extraction_day', 'views', 'subscribers', 'video_nr']) IS NOT NULL
