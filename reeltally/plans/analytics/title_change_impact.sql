WITH kept AS (
    SELECT DISTINCT ON (video_id, snapshot_day) video_id, snapshot_day, title, view_count
    FROM bundle_videos
    WHERE video_id IS NOT NULL AND title IS NOT NULL AND view_count IS NOT NULL
    ORDER BY row_id
), changes AS (
    SELECT *, lag(title) OVER (PARTITION BY video_id ORDER BY snapshot_day) AS old_title FROM kept
    QUALIFY title <> old_title
), compared AS (
    SELECT video_id, c.snapshot_day AS changed_on, old_title, c.title AS new_title,
           k.snapshot_day - c.snapshot_day AS days, (k.view_count - c.view_count) / days AS rate
    FROM changes c JOIN kept k USING (video_id)
)
SELECT video_id, changed_on, old_title, new_title,
       arg_min(rate, days) FILTER (days BETWEEN -7 AND -1) + 0 AS rate_before,
       arg_max(rate, days) FILTER (days BETWEEN 1 AND 7) AS rate_after,
       CASE WHEN rate_before > 0 THEN rate_after / rate_before END AS lift
FROM compared
GROUP BY video_id, changed_on, old_title, new_title
