SELECT ['channel_week', 'channel', 'week', 'total'][grouping(channel_id, week_start) + 1] AS grain,
       channel_id, week_start, count(DISTINCT video_id) AS videos,
       sum(view_delta)::BIGINT AS view_gain, sum(like_delta)::BIGINT AS like_gain,
       sum(comment_delta)::BIGINT AS comment_gain, CASE WHEN view_gain > 0 THEN like_gain / view_gain END AS like_rate
FROM (SELECT *, date_trunc('week', extraction_day)::DATE AS week_start FROM {{video_deltas}})
GROUP BY CUBE (channel_id, week_start)
HAVING videos > 0
