SELECT *, median(view_gain) OVER lookback AS baseline
FROM {{daily_view_gains}}
WINDOW lookback AS (
    PARTITION BY video_id ORDER BY extraction_day RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER lookback >= 7 AND view_gain >= 100 AND view_gain >= 5 * baseline
