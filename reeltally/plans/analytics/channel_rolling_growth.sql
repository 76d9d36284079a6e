SELECT c.channel_id, c.extraction_day, coalesce(sum(days_delta), 0)::BIGINT AS days_covered,
       sum(views_delta) / sum(days_delta) AS views_per_day,
       sum(subscribers_delta) / sum(days_delta) AS subscribers_per_day
FROM channel_evolution c
JOIN {{channel_deltas}} s ON s.channel_id = c.channel_id AND c.extraction_day - s.extraction_day BETWEEN 0 AND 6
GROUP BY ALL
