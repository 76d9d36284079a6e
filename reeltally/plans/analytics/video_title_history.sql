WITH kept AS (
    SELECT DISTINCT ON (video_id, snapshot_day) video_id, snapshot_day, title
    FROM bundle_videos
    WHERE video_id IS NOT NULL AND title IS NOT NULL
    ORDER BY row_id
), marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY snapshot_day) AS is_new FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY video_id ORDER BY snapshot_day) AS version_nr FROM marked
)
SELECT video_id, version_nr, title, min(snapshot_day) AS valid_from,
       lead(min(snapshot_day)) OVER (PARTITION BY video_id ORDER BY version_nr) AS valid_to, count(*) AS days_seen
FROM numbered
GROUP BY video_id, version_nr, title
