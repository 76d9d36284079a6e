WITH compared AS (
    SELECT *, median(view_count) OVER (PARTITION BY channel_id) AS usual FROM {{videos_with_latest_counters}}
), uses AS (
    SELECT channel_id, view_count / usual AS relative_views,
           unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}'))) AS term
    FROM compared
    WHERE usual > 0
)
SELECT term, count(*) AS videos, count(DISTINCT channel_id) AS channels, median(relative_views) AS median_relative_views
FROM uses
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY term
HAVING videos >= 3
