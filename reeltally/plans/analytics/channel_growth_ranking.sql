WITH later AS (
    SELECT DISTINCT ON (channel_id) * FROM channel_evolution ORDER BY extraction_day DESC
), earlier AS (
    SELECT DISTINCT ON (channel_id) * FROM channel_evolution
    WHERE extraction_day <= (SELECT max(extraction_day) - 28 FROM channel_evolution)
    ORDER BY extraction_day DESC
)
SELECT channel_id, channel_name, l.extraction_day - e.extraction_day AS days_covered,
       l.subscribers - e.subscribers AS subscriber_gain, l.views - e.views AS view_gain,
       CASE WHEN e.subscribers > 0 THEN subscriber_gain / e.subscribers END AS growth,
       rank() OVER (ORDER BY subscriber_gain DESC) AS gain_rank
FROM later l JOIN earlier e USING (channel_id) LEFT JOIN channel_details USING (channel_id)
WHERE days_covered > 0
