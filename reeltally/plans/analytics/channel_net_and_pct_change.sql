WITH grid AS (
    SELECT channel_id, unnest((SELECT list(DISTINCT extraction_day) FROM channel_evolution)) AS extraction_day
    FROM (SELECT DISTINCT channel_id FROM channel_evolution)
), cells AS (
    SELECT channel_id, extraction_day, unnest(['views', 'subscribers', 'videoNr']) AS attribute,
           unnest([views, subscribers, video_nr]) AS level
    FROM grid LEFT JOIN channel_evolution USING (channel_id, extraction_day)
), filled AS (
    SELECT *, last_value(level IGNORE NULLS) OVER (PARTITION BY channel_id, attribute ORDER BY extraction_day)
        AS carried
    FROM cells
)
SELECT channel_id, extraction_day, attribute, level - lag(level) OVER series AS net_diff,
       carried / nullif(lag(carried) OVER series, 0) - 1 AS perc_change
FROM filled
WINDOW series AS (PARTITION BY channel_id, attribute ORDER BY extraction_day)
