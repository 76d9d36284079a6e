SELECT row_id, video_id, title, descr
FROM {{cleaned_bundle_videos}}
WHERE row_id IN (SELECT min(row_id) FROM bundle_videos GROUP BY video_id, title, descr)
