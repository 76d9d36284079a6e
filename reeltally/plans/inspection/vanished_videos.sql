WITH history AS (
    FROM video_variables JOIN video_statics USING (video_id)
), last_facts AS (
    SELECT channel_id, video_id, max(extraction_day) AS last_seen, arg_max(view_count, extraction_day)
        AS last_view_count
    FROM history
    GROUP BY ALL
)
SELECT last_facts.*, count(*) AS missed_crawls
FROM last_facts JOIN (SELECT DISTINCT channel_id, extraction_day FROM history) USING (channel_id)
WHERE extraction_day > last_seen
GROUP BY ALL
HAVING missed_crawls >= 3
