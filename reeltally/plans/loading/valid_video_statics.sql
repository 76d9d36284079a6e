SELECT * FROM {{cleaned_bundle_videos}}
WHERE length(channel_id) <= 50 AND length(video_id) <= 50 AND length(title) <= 100 AND length(descr) <= 5000
  AND created_on IS NOT NULL AND duration IS NOT NULL
