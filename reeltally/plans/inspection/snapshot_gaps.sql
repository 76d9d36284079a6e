WITH snapshots AS (
    SELECT 'channel' AS kind, channel_id AS entity_id, extraction_day FROM channel_evolution
    UNION ALL
    SELECT 'video', video_id, extraction_day FROM video_variables
), gaps AS (
    SELECT kind, entity_id, lag(extraction_day) OVER (PARTITION BY kind, entity_id ORDER BY extraction_day) + 1
        AS gap_start,
           extraction_day - 1 AS gap_end
    FROM snapshots
    QUALIFY gap_start <= gap_end
), runs AS (
    SELECT DISTINCT kind, extraction_day FROM snapshots
)
SELECT *, gap_end - gap_start + 1 AS missing_days,
       (SELECT count(*) FROM runs WHERE runs.kind = gaps.kind AND extraction_day BETWEEN gap_start AND gap_end)
           AS missed_runs
FROM gaps
