SELECT row_number() OVER (ORDER BY channel_id, video_id) AS row_position, * FROM video_statics
QUALIFY row_position <= 5
