WITH leaders AS (
    SELECT channel_id, row_number() OVER (ORDER BY arg_max(subscribers, extraction_day) DESC, channel_id) - 1 AS place
    FROM channel_evolution
    GROUP BY channel_id
)
SELECT extraction_day,
       max(subscribers) FILTER (place = 0) AS channel_0, max(subscribers) FILTER (place = 1) AS channel_1,
       max(subscribers) FILTER (place = 2) AS channel_2, max(subscribers) FILTER (place = 3) AS channel_3,
       max(subscribers) FILTER (place = 4) AS channel_4, max(subscribers) FILTER (place = 5) AS channel_5,
       max(subscribers) FILTER (place = 6) AS channel_6, max(subscribers) FILTER (place = 7) AS channel_7
FROM channel_evolution JOIN leaders USING (channel_id)
GROUP BY extraction_day
