SELECT extraction_day,
       count(*) FILTER (s.counters = r.counters) AS agreeing, count(*) FILTER (s.counters <> r.counters) AS differing,
       count(*) FILTER (r.counters IS NULL) AS only_stored, count(*) FILTER (s.counters IS NULL) AS only_offered
FROM (SELECT *, [view_count, like_count, comment_count] AS counters FROM video_variables) s
FULL JOIN (SELECT *, [view_count, like_count, comment_count] AS counters FROM {{replace_snapshot_days}}) r
    USING (video_id, extraction_day)
WHERE extraction_day IN (SELECT extraction_day FROM {{valid_video_facts}})
GROUP BY extraction_day
